"""Null rate and cardinality profiles for every column in the model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide, sum_columns, within_rate
from tillhouse.model import NULL_RATE, DIRTY_TABLES, TABLES, Table
from tillhouse.operators.frames import union_all
from tillhouse.operators.profile import SKETCH_BITS, aggregate_per_column
from tillhouse.session import create_report_df
from tillhouse.sources.dataset import Dataset

# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
SKETCH_GROUPS = 256


def null_profile(
    spark: SparkSession, data_dir: str, *, declared_rate: float = NULL_RATE
) -> DataFrame:
    """Compute the null rate of every column and compare it with the declared rate.

    Nulls are expected only in the text columns of providers, articles and sales.
    """
    data = Dataset(spark, data_dir)

    def profile_table(table: Table) -> DataFrame:
        nullable_columns = table.text_columns if table in DIRTY_TABLES else []
        return aggregate_per_column(
            data.raw(table),
            table.columns,
            lambda name: {
                "row_count": F.expr("count(*)"),
                "null_count": F.expr(f"count(*) - count({name})"),
                "declared_rate": declared_rate if name in nullable_columns else 0.0,
            },
        ).withColumn("table_name", F.lit(table.name))

    return union_all(map(profile_table, TABLES)).select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        safe_divide("null_count", "row_count").alias("null_rate"),
        "declared_rate",
        (
            ~within_rate(
                F.col("null_count"), F.col("row_count"), F.col("declared_rate")
            )
        ).alias("over_declared"),
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate column cardinalities with HyperLogLog, to detect keys, constants and drift without shuffling rows."""
    data = Dataset(spark, data_dir)

    def build_sketches(table: Table) -> DataFrame:
        return aggregate_per_column(
            data.raw(table).withColumn(
                "sketch_group", F.spark_partition_id() % SKETCH_GROUPS
            ),
            table.columns,
            lambda name: {
                "filled_count": F.count(name),
                "sketch": F.expr(
                    f"hll_sketch_agg(nvl2({name}, xxhash64({name}), NULL), {SKETCH_BITS})"
                ),
            },
            F.col("sketch_group"),
        ).withColumn("table_name", F.lit(table.name))

    columns = [(table.name, name) for table in TABLES for name in table.columns]
    all_columns_df = create_report_df(
        spark, columns, "table_name string, column_name string"
    )
    return (
        union_all(
            [all_columns_df, *map(build_sketches, TABLES)]
        )  # Include the columns of empty tables.
        .groupBy("table_name", "column_name")
        .agg(
            *sum_columns("filled_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS estimate"),
        )
        .selectExpr(
            "table_name",
            "column_name",
            "filled_count",
            "least(estimate, filled_count) AS approx_distinct",
        )
    )
