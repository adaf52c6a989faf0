"""Deduplication and audits for duplicate rows, duplicate ids and products listed under multiple ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import null_if_missing, quoted
from tillhouse.model import ARTICLES, SALES, DIRTY_TABLES
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedupe import deduplicate_by_id, count_copies, merge_duplicates
from tillhouse.operators.frames import union_all
from tillhouse.operators.ids import (
    WORD,
    is_absent_from_mask,
    build_duplicate_masks,
    with_word_index,
)
from tillhouse.operators.joins import lookup
from tillhouse.session import run_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.folders import materialize


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct sales row with its occurrence count.

    This is lossless, so it is always safe. Duplicates that differ, even by a null, need `merge_duplicate_sales`.
    """
    return deduplicate_by_id(
        Dataset(spark, data_dir).raw(SALES), SALES.id, count_copies, copies=F.lit(1)
    )


def merge_duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales by id, filling nulls from other rows with the same id.

    The reports are built on these sales. `source_rows` is the number of input rows merged into each one.
    """

    def merge(duplicates: DataFrame) -> DataFrame:
        return merge_duplicates(duplicates, SALES.id, source_rows=F.count("*"))

    return deduplicate_by_id(
        Dataset(spark, data_dir).raw(SALES), SALES.id, merge, source_rows=F.lit(1)
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate id in providers, articles and sales as exact, differing only in nulls, or conflicting.

    Merging resolves the first two kinds. For conflicts it picks the minimum value, so they need manual review.
    """
    data = Dataset(spark, data_dir)
    audits = run_concurrently(
        spark,
        lambda table: audit_duplicate_keys(data.raw(table), table.id),
        DIRTY_TABLES,
    )
    return union_all(
        audit.select(F.lit(table.name).alias("table_name"), "*")
        for table, audit in zip(DIRTY_TABLES, audits)
    )


def audit_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Summarize how the rows of each duplicate key differ. Keys are counted first, since duplicates are rare."""
    duplicate_masks = materialize(build_duplicate_masks(df, key))
    duplicates = (
        lookup(with_word_index(df, key), duplicate_masks, WORD, how="inner")
        .where(~is_absent_from_mask(key))
        .select(*df.columns)
    )
    conflict_count_sql = " + ".join(
        f"IF(min({quoted(name)}) != max({quoted(name)}), 1, 0)" for name in df.columns
    )
    duplicate_kind_sql = "CASE WHEN distinct_rows = 1 THEN 'exact' WHEN conflict_columns > 0 THEN 'conflict' ELSE 'nulls_only' END"
    return (
        count_copies(duplicates, "_copies")
        .groupBy(F.col(key).alias("record_id"))
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.expr(conflict_count_sql).alias("conflict_columns"),
        )
        .where("row_count > 1")
        .withColumn("duplicate_kind", F.expr(duplicate_kind_sql))
    )


def duplicate_article_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate articles using connected components over shared barcodes or descriptions.

    Each article is linked only to the lowest article id with the same value, so the number of edges
    grows linearly rather than quadratically when many articles share a value.
    """
    data = Dataset(spark, data_dir)
    barcode, description = (
        null_if_missing(F.trim(name)) for name in ("barcode", "description")
    )
    match_keys = data.raw(ARTICLES).select(
        "article_id", F.posexplode(F.array(barcode, F.lower(description)))
    )
    match_keys = match_keys.toDF("article_id", "kind", "value").where(
        "value IS NOT NULL"
    )
    id_bounds = match_keys.groupBy("kind", "value").agg(
        F.min("article_id").alias("first"), F.max("article_id").alias("last")
    )
    edges = lookup(
        match_keys.distinct(),
        id_bounds.where("first != last"),
        ["kind", "value"],
        "article_id",
        "inner",
        match_keys,
    )

    components = connected_components(
        edges.select("article_id", "first")
    ).withColumnRenamed("node", "article_id")
    grouped = data.ids(ARTICLES).join(components, "article_id", "left")
    return grouped.selectExpr(
        "article_id",
        "coalesce(component, article_id) AS group_id",
        "coalesce(component_size, 1) AS group_size",
    )
