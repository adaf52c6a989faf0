"""Read-only data quality checks against the constraints declared in the model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import days_between, safe_divide
from tillhouse.functions.text import EAN13_PATTERN, ean13_check_digit, is_clock_time
from tillhouse.model import ARTICLES, MEMBERS, RETURNS, SALES, SNAPSHOTS, TABLES, Table
from tillhouse.operators.frames import explode_records, union_all
from tillhouse.operators.ids import (
    WORD,
    build_id_masks,
    is_absent_from_mask,
    with_word_index,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.profile import aggregate_per_column
from tillhouse.session import create_report_df
from tillhouse.sources.dataset import Dataset


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys for each relationship in the model.

    Foreign keys are aggregated by id before the join to the parent table, so hot keys don't skew the join.
    Tables are identified by their index in the model rather than by name to reduce shuffle size.
    """
    data = Dataset(spark, data_dir)
    table_index = TABLES.index
    relations = [
        (child, column, parent)
        for child in TABLES
        for column, parent in child.parents.items()
    ]

    def extract_foreign_keys(child: Table) -> DataFrame:
        records = (
            {
                "child": table_index(child),
                "parent": table_index(parent),
                "id": F.col(column),
            }
            for column, parent in child.parents.items()
        )
        return data.raw(child).select(explode_records(records))

    foreign_keys = union_all(
        extract_foreign_keys(table) for table in TABLES if table.parents
    )
    parent_ids = union_all(
        data.raw(parent).selectExpr(
            f"{table_index(parent)} AS parent", f"{parent.id} AS id"
        )
        for parent in dict.fromkeys(parent for _, _, parent in relations)
    )
    counts = (
        with_word_index(foreign_keys.groupBy("child", "parent", "id").count(), "id")
        .join(build_id_masks(parent_ids, "id", by=["parent"]), ["parent", WORD], "left")
        .withColumn("is_orphan", is_absent_from_mask("id"))
        .groupBy("child", "parent")
        .agg(
            F.expr("sum(count) AS child_rows"),
            F.expr("sum(count) FILTER (WHERE id IS NULL) AS null_keys"),
            F.expr("sum(count) FILTER (WHERE is_orphan) AS orphan_rows"),
            F.expr("count_if(is_orphan) AS orphan_keys"),
        )
    )
    relation_names = create_report_df(
        spark,
        [
            (table_index(child), table_index(parent), child.name, column, parent.name)
            for child, column, parent in relations
        ],
        "child int, parent int, child_table string, child_column string, parent_table string",
    )
    report = (
        relation_names.join(counts, ["child", "parent"], "left")
        .drop("child", "parent")
        .fillna(0)
    )
    return report.withColumn("orphan_rate", safe_divide("orphan_rows", "child_rows"))


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values and dates outside their declared ranges. Nulls and NaN aren't checked.

    Bounds are inclusive. If all failures are above the upper bound, the unit or century may be wrong.
    """
    data = Dataset(spark, data_dir)

    def check_table(table: Table) -> DataFrame:
        def build_aggregates(name: str) -> dict[str, Column]:
            value = (
                F.nanvl(name, F.lit(None))
                if table.columns[name] == "double"
                else F.col(name)
            )
            low, high = table.ranges[name]
            return {
                "checked_count": F.count(value),
                "below_count": F.count_if(value < low),
                "above_count": F.count_if(value > high),
            }

        return aggregate_per_column(
            data.raw(table), table.ranges, build_aggregates
        ).select(F.lit(table.name).alias("table_name"), "*")

    checks = union_all(check_table(table) for table in TABLES if table.ranges)
    return checks.withColumn(
        "failure_rate",
        safe_divide(F.expr("below_count + above_count"), "checked_count"),
    )


def domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid categorical values and times of day in members, sales and returns, with their counts.

    Reports group by exact value, so differences in case or whitespace would split their totals.
    `first_id` identifies an example record.
    """
    data = Dataset(spark, data_dir)

    def find_violations(table: Table) -> DataFrame:
        is_allowed = {
            name: F.col(name).isin(*labels) for name, labels in table.labels.items()
        }
        if table is SALES:
            is_allowed["sold_at"] = is_clock_time(F.col("sold_at"))
        records = (
            {"column_name": name, "bad_value": F.when(~condition, F.col(name))}
            for name, condition in is_allowed.items()
        )
        source_columns = [
            F.lit(table.name).alias("table_name"),
            F.col(table.id).alias("id"),
        ]
        return (
            data.raw(table)
            .select(*source_columns, explode_records(records))
            .where("bad_value IS NOT NULL")
        )

    return (
        union_all(map(find_violations, (MEMBERS, SALES, RETURNS)))
        .groupBy("table_name", "column_name", "bad_value")
        .agg(F.count("*").alias("row_count"), F.min("id").alias("first_id"))
    )


def barcode_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each article's EAN-13 barcode and count the other articles that share it.

    At the point of sale, an invalid barcode won't scan and a duplicate records the sale against the wrong article.
    """
    articles = Dataset(spark, data_dir).merged(ARTICLES).select("article_id", "barcode")
    verdict = (
        F.when(F.isnull("barcode"), "missing")
        .when(F.isnull("expected_digit"), "bad_format")
        .when(
            ~F.col("barcode").endswith(F.col("expected_digit").cast("string")),
            "bad_check_digit",
        )
        .otherwise("valid")
    )
    return (
        lookup(
            articles,
            articles.groupBy("barcode").count(),
            "barcode",
            spread_by="article_id",
        )
        .withColumn(
            "expected_digit",
            F.when(F.col("barcode").rlike(EAN13_PATTERN), ean13_check_digit("barcode")),
        )
        .withColumn("verdict", verdict)
        .selectExpr(
            "article_id",
            "barcode",
            "expected_digit",
            "verdict",
            "coalesce(count - 1, 0) AS shared_with",
        )
    )


def cross_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records whose values are inconsistent with each other or with master data dates, and by how much.

    Each value may be in range on its own, as in a sale dated before its article was created. `excess` is in days
    for dates and in units for stock. Nulls and missing parent records don't count as violations.
    """
    data = Dataset(spark, data_dir)
    sales = data.merged(SALES)
    for parent, date_column in ((MEMBERS, "registered_on"), (ARTICLES, "created_at")):
        sales = lookup(
            sales,
            data.merged(parent).select(parent.id, date_column),
            parent.id,
            "sale_id",
            like=data.raw(SALES),
        )
    return union_all(
        [
            _find_rule_violations(
                data.raw(MEMBERS),
                MEMBERS,
                purchase_before_registration=_excess_if_at_least(
                    1, days_between("last_purchase_on", "registered_on")
                ),
            ),
            _find_rule_violations(
                data.raw(SNAPSHOTS),
                SNAPSHOTS,
                min_not_below_max=_excess_if_at_least(
                    0, F.expr("bigint(min_level) - max_level")
                ),
                reserved_over_on_hand=_excess_if_at_least(
                    1, F.expr("bigint(reserved) - on_hand")
                ),
            ),
            _find_rule_violations(
                sales,
                SALES,
                sale_before_registration=_excess_if_at_least(
                    1, days_between("sold_on", "registered_on")
                ),
                sale_before_article=_excess_if_at_least(
                    1, days_between("sold_on", F.to_date("created_at"))
                ),
            ),
        ]
    )


def _excess_if_at_least(threshold: int, excess: Column) -> Column:
    return F.when(excess >= threshold, excess.cast("bigint"))


def _find_rule_violations(
    df: DataFrame, table: Table, **excess_by_rule: Column
) -> DataFrame:
    """Return one row per record and violated rule. A non-null excess marks a violation."""
    rules = explode_records(
        {"rule_name": rule, "excess": excess} for rule, excess in excess_by_rule.items()
    )
    checked = df.select(
        F.lit(table.name).alias("table_name"), F.col(table.id).alias("record_id"), rules
    )
    return checked.where("excess IS NOT NULL")
