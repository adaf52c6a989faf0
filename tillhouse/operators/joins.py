"""Skew-tolerant joins that return at most one row per input row.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which isn't the
case when one side was just merged or aggregated by the join key. Hot keys are therefore salted here.

The joins share two arguments. `spread_by` optionally names a high-cardinality column used to distribute
a hot key's rows across tasks. `like` is a DataFrame with a similar key distribution that is cheaper
to sample, such as the stored table that the rows were derived from.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.ids import (
    WORD,
    build_id_masks,
    is_absent_from_mask,
    with_word_index,
)
from tillhouse.operators.skew import SALT_COLUMN, HotKeys
from tillhouse.session import is_broadcastable
from tillhouse.sources.folders import materialize


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    spread_by: str | None = None,
    how: str = "left",
    like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join `rows` to `table`, which must be unique on the join key `on`. `how` must be inner or a left join type.

    A table within the session's broadcast threshold is left to Spark to broadcast. Otherwise hot keys,
    including null, are salted, and only their rows in `table` are replicated. `tasks`, if given, sets the
    number of partitions for that join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(table):
        return rows.join(table, keys, how)
    if hot_keys := HotKeys.find(rows if like is None else like, keys):
        rows, table, keys = (
            hot_keys.deal(rows, spread_by),
            hot_keys.repeat(_align_key_types(table, rows, keys)),
            [*keys, SALT_COLUMN],
        )
    if tasks:
        rows = rows.repartition(tasks, *keys)
        table = table.repartition(tasks, *keys)
    joined_df = rows.join(table, keys, how)
    return joined_df.drop(SALT_COLUMN) if hot_keys else joined_df


def flag_orphan_keys(
    rows: DataFrame,
    parent_df: DataFrame,
    on: str,
    flag_column: str,
    spread_by: str | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add `flag_column`, true where the foreign key `on` is absent from `parent_df`. Null keys are not flagged.

    As bitmasks, the ids of a large parent may still be broadcastable. The masks are materialized to get their size.
    """
    masks_df = build_id_masks(parent_df, on)
    lookup_df = masks_df if is_broadcastable(masks_df) else materialize(masks_df)
    joined_df = lookup(
        with_word_index(rows, on),
        lookup_df,
        WORD,
        spread_by,
        like=None if like is None else with_word_index(like, on),
    )
    return joined_df.select(*rows.columns, is_absent_from_mask(on).alias(flag_column))


def as_of_join(
    rows: DataFrame,
    states_df: DataFrame,
    keys: Sequence[str],
    row_date_column: str,
    state_date_column: str,
    spread_by: str | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each row to its key's latest state on or before the row's date, or to nulls if there is none.

    `states_df` must have at most one row per key and date. Both sides are sorted together in one shuffle, so no
    row ever matches more than one state. Hot keys are salted, and their states are replicated for each salt value.
    """
    partition_keys = list(keys)
    state_columns = [name for name in states_df.columns if name not in keys]
    left_df = rows.withColumn("_day", F.col(row_date_column))
    right_df = _align_key_types(states_df, rows, keys).select(
        *keys,
        F.col(state_date_column).alias("_day"),
        F.struct(*state_columns).alias("_state"),
    )
    if hot_keys := HotKeys.find(rows if like is None else like, keys):
        left_df = hot_keys.deal(left_df, spread_by)
        right_df = hot_keys.repeat(right_df)
        partition_keys = [*keys, SALT_COLUMN]
    is_left_row = F.col("_state").isNull()
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("_day", is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([left_df, right_df])
        .withColumn("_latest", F.last("_state", ignorenulls=True).over(running_window))
        .where(is_left_row)
        .select(*rows.columns, "_latest.*")
    )


def _align_key_types(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the join keys of `table` to their types in `rows`, as equal numbers of different types hash differently."""
    return table.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    )
