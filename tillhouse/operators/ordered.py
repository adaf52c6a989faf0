"""Running sums, ranks, lag and lead over groups that may be too large for one task.

A window sends a whole group to one task. Large groups are instead range-partitioned into sorted slices.
The window runs within each slice, and the results are combined with carry-over values from the group's
other slices, taken from a table with at most two rows per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.skew import HotKeys
from tillhouse.sources.folders import materialize

_UNBOUNDED_PRECEDING = Window.unboundedPreceding
_UNBOUNDED_FOLLOWING = Window.unboundedFollowing


@dataclass(frozen=True, eq=False)
class SliceableWindowFunction:
    """A window function and the logic for combining its per-slice results."""

    over_rows: Callable[[WindowSpec], Column]
    slice_summary: Column
    over_summaries: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> SliceableWindowFunction:
    """Sum a non-null value over the current and all preceding rows. Summing 1 gives the row number."""
    return SliceableWindowFunction(
        lambda rows: F.sum(value).over(rows.rowsBetween(_UNBOUNDED_PRECEDING, 0)),
        F.sum(value),
        lambda summary, window: F.sum(summary).over(
            window.rowsBetween(_UNBOUNDED_PRECEDING, -1)
        ),
        _add_offset,
    )


def total(value: Column | str) -> SliceableWindowFunction:
    """Sum a non-null value over the whole group."""
    return SliceableWindowFunction(
        lambda rows: F.sum(value).over(
            rows.rowsBetween(_UNBOUNDED_PRECEDING, _UNBOUNDED_FOLLOWING)
        ),
        F.sum(value),
        lambda summary, window: F.sum(summary).over(
            window.rowsBetween(_UNBOUNDED_PRECEDING, _UNBOUNDED_FOLLOWING)
        )
        - summary,
        _add_offset,
    )


def lag_value(value: Column | str) -> SliceableWindowFunction:
    """Get the previous row's `value`, or null for the first row. `value` must be non-null."""
    return SliceableWindowFunction(
        F.lag(value).over,
        F.max_by(value, "_place"),
        lambda summary, window: F.lag(summary).over(window),
        F.coalesce,
    )


def lead_value(value: Column | str) -> SliceableWindowFunction:
    """Get the next row's `value`, or null for the last row. `value` may be null only in the first row."""
    return SliceableWindowFunction(
        F.lead(value).over,
        F.min_by(value, "_place"),
        lambda summary, window: F.lead(summary).over(window),
        F.coalesce,
    )


def with_window_columns(
    rows: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[str | Column],
    tasks: int | None = None,
    **window_funcs: SliceableWindowFunction,
) -> DataFrame:
    """Add `window_funcs` as columns, partitioned by `hot_keys.keys` and ordered by `order_by`.

    Only hot groups are sliced. `tasks`, if given, sets the number of partitions for the other groups.
    """
    window = Window.partitionBy(*hot_keys.keys).orderBy(*order_by)

    def apply_unsliced(df: DataFrame) -> DataFrame:
        partitioned_df = df.repartition(tasks, *hot_keys.keys) if tasks else df
        return partitioned_df.withColumns(
            {name: func.over_rows(window) for name, func in window_funcs.items()}
        )

    if not hot_keys:
        return apply_unsliced(rows)
    is_hot = hot_keys.pieces() > 1
    return apply_unsliced(rows.where(~is_hot)).unionByName(
        with_sliced_window_columns(
            rows.where(is_hot), hot_keys.keys, order_by, **window_funcs
        )
    )


def with_sliced_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    **window_funcs: SliceableWindowFunction,
) -> DataFrame:
    """Add `window_funcs` as columns over large groups ordered by `order_by`. Without keys, all rows form one group."""
    sliced_df = _range_partition_and_sort(rows, keys, order_by)
    summary_window = Window.partitionBy("_group").orderBy("_slice")
    carry_over_df = (
        sliced_df.groupBy("_slice", "_group")
        .agg(*[func.slice_summary.alias(name) for name, func in window_funcs.items()])
        .select(
            "_slice",
            "_group",
            F.count("*")
            .over(
                summary_window.rowsBetween(_UNBOUNDED_PRECEDING, _UNBOUNDED_FOLLOWING)
            )
            .alias("_slices"),
            *[
                func.over_summaries(F.col(name), summary_window).alias(
                    f"_carried_{name}"
                )
                for name, func in window_funcs.items()
            ],
        )
        # Only the first and last groups in a slice can span multiple slices, which bounds the broadcast size.
        .where("_slices > 1")
    )
    slice_window = Window.partitionBy("_slice", *keys).orderBy("_place")
    return (
        sliced_df.withColumns(
            {name: func.over_rows(slice_window) for name, func in window_funcs.items()}
        )
        .join(F.broadcast(carry_over_df), ["_slice", "_group"], "left")
        .select(
            *rows.columns,
            *[
                func.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
                for name, func in window_funcs.items()
            ],
        )
    )


def with_row_number(
    rows: DataFrame, order_by: Sequence[str | Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, the 1-based row number by `order_by`, and `total_rows`. The rows are shuffled only once.

    With `by`, which must have very low cardinality, each group is numbered separately.
    """
    sliced_df = _range_partition_and_sort(rows, by, order_by)
    summary_window = Window.partitionBy("_group").orderBy("_slice")
    offsets_df = (
        sliced_df.groupBy("_slice", "_group")
        .agg(F.count("*").alias("rows"), F.max("_place").alias("last_place"))
        .select(
            "_slice",
            "_group",
            (
                F.sum("rows").over(summary_window.rowsBetween(_UNBOUNDED_PRECEDING, 0))
                - F.col("last_place")
            ).alias("_offset"),
            F.sum("rows")
            .over(
                summary_window.rowsBetween(_UNBOUNDED_PRECEDING, _UNBOUNDED_FOLLOWING)
            )
            .alias("total_rows"),
        )
    )
    return sliced_df.join(F.broadcast(offsets_df), ["_slice", "_group"]).select(
        *rows.columns, F.expr("_place + _offset AS position"), "total_rows"
    )


def ntile_from_rank(rank: Column, row_count: Column, num_buckets: int) -> Column:
    """Return the NTILE bucket for `rank`. Bucket sizes differ by at most one, with larger buckets first."""
    base_size = F.call_function("div", row_count, F.lit(num_buckets))
    num_larger_buckets = row_count % num_buckets
    is_in_larger_bucket = rank <= num_larger_buckets * (base_size + 1)
    bucket_index = F.when(
        is_in_larger_bucket, F.call_function("div", rank - 1, base_size + 1)
    ).otherwise(F.call_function("div", rank - 1 - num_larger_buckets, base_size))
    return (bucket_index + 1).cast("int")


def _add_offset(within: Column, carried: Column) -> Column:
    return within + F.coalesce(carried, F.lit(0))


def _range_partition_and_sort(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition and sort the rows, adding `_group`, `_slice` and `_place`, which is consecutive within a slice.

    Spark resamples the range boundaries on each run, so the result is materialized to give all readers the same slices.
    """
    sorted_df = rows.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    slice_columns = {
        "_group": F.struct(*keys) if keys else F.lit(0),
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(slice_columns))
