"""Table and column profiling in a single pass per table."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted
from tillhouse.operators.frames import explode_records, union_all
from tillhouse.session import create_report_df

# 2 ** 14 buckets give a HyperLogLog sketch a standard error of 0.8% in at most 16 kB.
SKETCH_BITS = 14


def aggregate_per_column(
    rows: DataFrame,
    columns: Iterable[str],
    build_aggs: Callable[[str], Mapping[str, object]],
    *by: Column,
) -> DataFrame:
    """Return one row per `by` group and `column_name`, with the aggregates `build_aggs` defines for that column."""
    return rows.groupBy(*by).agg(
        explode_records({"column_name": name, **build_aggs(name)} for name in columns)
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `row_count` for each table, including empty ones, using a single aggregation."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts_df = create_report_df(
        spark, [(name, 0) for name in tables], "table_name string, counts int"
    )
    tagged_dfs = [
        df.select(F.lit(name).alias("table_name"), F.lit(1).alias("counts"))
        for name, df in tables.items()
    ]
    return (
        union_all([zero_counts_df, *tagged_dfs])
        .groupBy("table_name")
        .agg(F.sum("counts").alias("row_count"))
    )


def count_nulls(columns: Iterable[str]) -> Column:
    """Count the nulls across `columns` in each row."""
    return F.expr(
        " + ".join(["0", *(f"int({quoted(name)} IS NULL)" for name in columns)])
    )


def count_characters(columns: Iterable[str]) -> Column:
    """Count the Unicode code points across the string `columns` in each row."""
    return F.expr(
        " + ".join(
            ["0L", *(f"coalesce(length({quoted(name)}), 0)" for name in columns)]
        )
    )
