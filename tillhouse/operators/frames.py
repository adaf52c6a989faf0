"""Small helpers for reshaping DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import get_shuffle_partitions

ROWS_PER_BLOCK = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cast_to_double(rows: DataFrame, *columns: str) -> DataFrame:
    """Cast `columns`, typically exact decimal sums, to double for output."""
    return rows.withColumns({name: F.col(name).cast("double") for name in columns})


def fill_nulls_with_zero(rows: DataFrame, *columns: str) -> DataFrame:
    """Replace nulls in `columns`, such as counts and sums over no rows, with 0. Column types are preserved."""
    return rows.withColumns({name: F.coalesce(name, F.lit(0)) for name in columns})


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator that emits one row per record. A record maps column names to expressions or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns and block predicate pushdown, so later filters don't recompute them.

    Spark pushes a filter below `withColumn` by inlining the column's expression once per reference.
    It can't do that with the output of a generator.
    """
    return rows.withColumns(columns).select(
        *rows.columns, F.inline(F.array(F.struct(*columns)))
    )


def repeat_rows(
    rows: DataFrame, count_column: str, index_column: str, block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Repeat each row `count_column` times, which must be at least 1, numbering the copies from 1 in `index_column`.

    Counts above `block` are split into blocks and distributed across partitions. `rows` is read twice.
    """
    repeat_count = F.col(count_column)
    block_start = F.col("_block_start")
    low_count_df = rows.where(repeat_count <= block).withColumn(
        index_column, F.explode(F.sequence(F.lit(1), repeat_count))
    )
    high_count_df = (
        rows.where(repeat_count > block)
        .withColumn(
            "_block_start", F.explode(F.sequence(F.lit(1), repeat_count, F.lit(block)))
        )
        .repartition(get_shuffle_partitions(rows.sparkSession), block_start)
        .withColumn(
            index_column,
            F.explode(
                F.sequence(
                    block_start, F.least(block_start + (block - 1), repeat_count)
                )
            ),
        )
    )
    return low_count_df.unionByName(high_count_df.drop("_block_start")).drop(
        count_column
    )
