"""Sample a dataset while preserving referential integrity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import JobFailedError
from tillhouse.functions.draws import RowRandomGenerator
from tillhouse.model import (
    ARTICLES,
    MEMBERS,
    ARTICLE_STORE_KEYS,
    PROVIDERS,
    RETURNS,
    SALES,
    SNAPSHOTS,
    STORES,
    TABLES,
    Table,
)
from tillhouse.operators.frames import union_all, fill_nulls_with_zero
from tillhouse.operators.joins import flag_orphan_keys
from tillhouse.session import (
    run_concurrently,
    is_broadcastable,
    estimate_num_partitions,
)
from tillhouse.sources import files, folders
from tillhouse.sources.dataset import Dataset


def sample_consistent_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    share: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Write a reproducible development sample of the seven tables and return each record's sampling outcome.

    Samples a fraction `share` of members with all their sales, and of article-store pairs with all their snapshots.
    Sales with no matching member and returns with no matching sale are sampled independently. Sampled sales keep
    their returns, and all referenced parent records are included. Duplicates and orphan keys are left unchanged.
    """
    source = Dataset(spark, data_dir)
    sample = Dataset(spark, output_dir or folders.new_scratch_path(spark, "sample"))
    if folders.is_same(spark, sample.folder, data_dir):
        raise JobFailedError(
            "The sample would replace the tables that it is drawn from; choose another output folder."
        )

    def is_sampled(table: Table, *key_cols: str) -> Column:
        return RowRandomGenerator(
            seed, table.name, F.struct(*key_cols or [table.id])
        ).chance("sample", share)

    def write_sample(table: Table, df: DataFrame) -> None:
        files.write_export(
            df.select(*table.columns), sample.folder, table.name, "parquet"
        )

    def write_referenced_records(table: Table) -> None:
        df = _flag_known_keys(
            source.raw(table), _get_referenced_ids(table, sample), table.id
        )
        write_sample(
            table,
            df.where(
                F.col("is_known")
                | (is_sampled(MEMBERS) if table is MEMBERS else F.lit(False))
            ),
        )

    sales = _flag_known_keys(
        source.raw(SALES), source.raw(MEMBERS), MEMBERS.id, SALES.id
    )
    sales = sales.repartition(
        estimate_num_partitions(spark, source.raw(SALES).count()), SALES.id
    ).groupBy(SALES.id)
    sales = folders.materialize(
        sales.agg(
            F.count("*").alias("source_rows"),
            (~F.bool_or("is_known") & is_sampled(SALES)).alias("is_drawn"),
            F.bool_or(F.col("is_known") & is_sampled(MEMBERS)).alias(
                "is_of_drawn_member"
            ),
        )
    )
    sampled_sales = sales.where("is_drawn OR is_of_drawn_member")
    write_sample(
        SALES,
        _flag_known_keys(source.raw(SALES), sampled_sales, SALES.id).where("is_known"),
    )
    returns = _flag_known_keys(
        source.raw(RETURNS), source.raw(SALES), SALES.id, RETURNS.id
    )
    returns = returns.withColumn(
        "is_drawn", ~F.col("is_known") & is_sampled(RETURNS)
    ).drop("is_known")
    write_sample(
        RETURNS,
        _flag_known_keys(returns, sample.raw(SALES), SALES.id, RETURNS.id).where(
            "is_drawn OR is_known"
        ),
    )
    snapshots = source.raw(SNAPSHOTS).withColumn(
        "is_drawn", is_sampled(SNAPSHOTS, *ARTICLE_STORE_KEYS)
    )
    write_sample(SNAPSHOTS, snapshots.where("is_drawn"))
    run_concurrently(spark, write_referenced_records, [MEMBERS, STORES, ARTICLES])
    write_referenced_records(PROVIDERS)
    verify_references(source, sample)

    members = source.raw(MEMBERS).withColumn("is_drawn", is_sampled(MEMBERS))
    records_by_table = {SALES: sales}
    for table, df in {MEMBERS: members, SNAPSHOTS: snapshots, RETURNS: returns}.items():
        records_by_table[table] = df.withColumn("source_rows", F.lit(1))
    for table in (PROVIDERS, STORES, ARTICLES):
        source_counts = (
            source.raw(table).groupBy(table.id).agg(F.count("*").alias("source_rows"))
        )
        records_by_table[table] = source_counts.withColumn("is_drawn", F.lit(False))
    return union_all(
        _with_subset_row_counts(records_by_table[table], source, sample, table)
        for table in TABLES
    )


def verify_references(source: Dataset, sample: Dataset) -> None:
    """Raise if a sampled row references a record that exists in the source but is missing from the sample."""
    violations = []
    for parent in dict.fromkeys(
        parent for table in TABLES for parent in table.parents.values()
    ):
        missing_ids = (
            _get_referenced_ids(parent, sample)
            .distinct()
            .join(sample.raw(parent), parent.id, "left_anti")
        )
        violations.append(
            source.raw(parent)
            .join(missing_ids, parent.id, "left_semi")
            .select(F.lit(parent.name).alias("name"))
        )
    if table_names := sorted(
        row.name for row in union_all(violations).distinct().collect()
    ):
        raise JobFailedError(
            f"The copy lacks records of {', '.join(table_names)} that its rows refer to."
        )


def _get_referenced_ids(parent: Table, dataset: Dataset) -> DataFrame:
    return union_all(
        dataset.raw(child).select(parent.id)
        for child in TABLES
        if parent in child.parents.values()
    )


def _flag_known_keys(
    df: DataFrame, parent_df: DataFrame, join_key: str, spread_by: str | None = None
) -> DataFrame:
    """Add an `is_known` flag that is true where the row's `join_key` value exists in `parent_df`."""
    flagged_df = flag_orphan_keys(df, parent_df, join_key, "is_unknown", spread_by)
    return flagged_df.withColumn(
        "is_known", F.isnotnull(join_key) & ~F.col("is_unknown")
    ).drop("is_unknown")


def _with_subset_row_counts(
    df: DataFrame, source: Dataset, sample: Dataset, table: Table
) -> DataFrame:
    sampled_ids = sample.raw(table).select(table.id)
    if not is_broadcastable(sample.raw(table)):
        num_partitions = estimate_num_partitions(
            source.spark, source.raw(table).count()
        )
        df = df.repartition(num_partitions, table.id)
        sampled_ids = sampled_ids.repartition(num_partitions, table.id)
        # Force a sort-merge join: ids compress so well that Spark would otherwise broadcast millions of them.
        df = df.hint("merge")
    sample_counts = sampled_ids.groupBy(table.id).agg(F.count("*").alias("kept_rows"))
    return fill_nulls_with_zero(
        df.join(sample_counts, table.id, "left"), "kept_rows"
    ).selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.id} AS record_id",
        "bigint(source_rows)",
        "is_drawn",
        "kept_rows",
    )
