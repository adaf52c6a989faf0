"""Deduplication by aggregation, so heavily duplicated keys are reduced map-side before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted
from tillhouse.operators.ids import (
    WORD,
    build_mixed_condition_masks,
    is_absent_from_mask,
    build_duplicate_masks,
    bitmap_word_index,
)
from tillhouse.session import is_broadcastable
from tillhouse.sources.folders import materialize

# Approximate ratio of a table's size to the size of its duplicate id list.
TABLE_TO_DUPLICATES_RATIO = 1_000


def count_copies(rows: DataFrame, count_as: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(count_as))


def merge_duplicates(rows: DataFrame, /, *keys: str, **extra_aggs: Column) -> DataFrame:
    """Return one row per key with the minimum non-null value of each column, followed by `extra_aggs`.

    Duplicates often differ only in which values are missing. Taking the minimum fills those nulls and
    resolves real conflicts deterministically, regardless of row order.
    """
    value_columns = [
        quoted(name)
        for name in rows.columns
        if name not in keys and name not in extra_aggs
    ]
    aggs = [F.expr(f"min({name}) AS {name}") for name in value_columns] + [
        agg.alias(name) for name, agg in extra_aggs.items()
    ]
    return rows.groupBy(*keys).agg(*aggs) if aggs else rows.distinct()


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest full row for each key according to `order_by`, followed by `extra_aggs`."""
    value_columns = [
        name for name in rows.columns if name not in keys and name not in order_by
    ]
    latest_df = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_columns)).alias("_latest"), *extra_aggs
    )
    extra_columns = latest_df.columns[len(keys) + 1 :]
    return latest_df.select(
        *[name if name in keys else f"_latest.{name}" for name in rows.columns],
        *extra_columns,
    )


def deduplicate_by_id(
    stored_df: DataFrame,
    key: str,
    deduplicate: Callable[[DataFrame], DataFrame],
    where: Column | None = None,
    **unique_row_columns: Column,
) -> DataFrame:
    """Compute `deduplicate(stored_df)`, avoiding a shuffle of rows with unique ids where possible.

    For a row with a unique id, `deduplicate` must do nothing but add `unique_row_columns`.

    `key` must be a non-null integer id. Duplicate ids are rare, so they are detected first. If their masks
    fit the broadcast threshold, only their rows are shuffled, and later filters are pushed down to the scan.
    Detection is skipped for small tables, where it isn't worth the cost, and for tables so large that the
    masks would exceed the threshold.

    `where` filters the result, and may match a deduplicated row only if it matches one of its source rows. Without
    broadcastable masks, it limits the shuffle to matching rows and their few non-matching duplicates.
    """
    duplicate_masks_df = None
    if not is_broadcastable(stored_df) and is_broadcastable(
        stored_df, times=TABLE_TO_DUPLICATES_RATIO
    ):
        duplicate_masks_df = materialize(build_duplicate_masks(stored_df, key))
    if duplicate_masks_df is not None and is_broadcastable(duplicate_masks_df):
        duplicates_df, unique_df = split_by_masks(stored_df, key, duplicate_masks_df)
        deduplicated_df = deduplicate(duplicates_df).unionByName(
            unique_df.withColumns(unique_row_columns)
        )
    elif where is None or is_broadcastable(stored_df):
        deduplicated_df = deduplicate(stored_df)
    else:
        deduplicated_df = deduplicate(_filter_with_duplicates(stored_df, key, where))
    return deduplicated_df if where is None else deduplicated_df.where(where)


def split_by_masks(
    rows: DataFrame, key: str, masks_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose id is in the materialized `masks_df` and the rest.

    Spark handles skew in these joins itself if an id is hot.
    """
    is_in_mask = (bitmap_word_index(key) == F.col(WORD)) & ~is_absent_from_mask(key)
    return rows.join(masks_df, is_in_mask, "left_semi"), rows.join(
        masks_df, is_in_mask, "left_anti"
    )


def _filter_with_duplicates(
    stored_df: DataFrame, key: str, condition: Column
) -> DataFrame:
    """Return the rows matching `condition`, which must never be null, and all other rows sharing their ids."""
    mixed_masks_df = materialize(build_mixed_condition_masks(stored_df, key, condition))
    if mixed_masks_df.isEmpty():
        return stored_df.where(condition)
    return stored_df.where(condition).unionByName(
        split_by_masks(stored_df.where(~condition), key, mixed_masks_df)[0]
    )
