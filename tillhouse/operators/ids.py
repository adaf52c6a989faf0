"""Exact sets of integer ids, represented as bitmaps.

Sequential ids are dense and mostly clustered within one file. Packing them into 64-bit words shrinks them
up to 64-fold before the shuffle. Sparse ids take one word each, which costs the same as a DISTINCT.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_columns
from tillhouse.functions.text import quoted

WORD, MASK = "_word", "_mask"


def bitmap_word_index(key: str) -> Column:
    """Return the index of the 64-bit word that contains the id."""
    return F.expr(f"shiftright(bigint({quoted(key)}), 6)")


def with_word_index(rows: DataFrame, key: str) -> DataFrame:
    return rows.withColumn(WORD, bitmap_word_index(key))


def bitmask_agg(key: str) -> Column:
    """Aggregate ids that share a word index into a bitmask."""
    return F.bit_or(_id_bit(key))


def build_id_masks(rows: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Build a bitmap of the ids in each `by` group, with one mask per word."""
    return (
        with_word_index(rows, key).groupBy(*by, WORD).agg(bitmask_agg(key).alias(MASK))
    )


def is_absent_from_mask(key: str) -> Column:
    """Check whether a row joined to its word's mask has a non-null id absent from it. A null mask counts as empty."""
    return F.coalesce(
        F.coalesce(MASK, F.lit(0)).bitwiseAND(_id_bit(key)) == 0, F.lit(False)
    )


def compute_id_stats(
    rows: DataFrame, key: str, by: Sequence[str] = (), added: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_count`, `distinct_ids`, `min_id`, `max_id` and the sums of the `added` columns per `by` group."""
    word_stats_df = (
        with_word_index(rows, key)
        .groupBy(*by, WORD)
        .agg(
            F.count("*").alias("row_count"),
            F.bit_count(bitmask_agg(key)).alias("distinct_ids"),
            F.min(key).alias("min_id"),
            F.max(key).alias("max_id"),
            *sum_columns(*added),
        )
    )
    min_max_aggs = [F.min("min_id").alias("min_id"), F.max("max_id").alias("max_id")]
    return word_stats_df.groupBy(*by).agg(
        *sum_columns("row_count", "distinct_ids"), *min_max_aggs, *sum_columns(*added)
    )


def build_duplicate_masks(rows: DataFrame, key: str) -> DataFrame:
    """Build masks containing every duplicate id. An id with three or more rows may cause false positives in its word.

    Ids that occur an even number of times cancel out under XOR. If one extra row for each of them accounts
    for all surplus rows in the word, no other id in it is duplicated. Otherwise all its ids are included.
    """
    seen_mask = bitmask_agg(key)
    word_stats_df = rows.groupBy(bitmap_word_index(key).alias(WORD)).agg(
        seen_mask.alias("seen"),
        seen_mask.bitwiseXOR(F.bit_xor(_id_bit(key))).alias("seen_evenly"),
        (F.count("*") - F.bit_count(seen_mask)).alias("surplus_rows"),
    )
    duplicate_mask_sql = "IF(surplus_rows = bit_count(seen_evenly), seen_evenly, seen)"
    return word_stats_df.where("surplus_rows > 0").selectExpr(
        WORD, f"{duplicate_mask_sql} AS {MASK}"
    )


def build_mixed_condition_masks(
    rows: DataFrame, key: str, condition: Column
) -> DataFrame:
    """Build masks of the ids that have both a row that matches `condition` and one that doesn't."""
    matching_mask, non_matching_mask = (
        F.bit_or(F.when(predicate, _id_bit(key)))
        for predicate in (condition, ~condition)
    )
    masks_df = rows.groupBy(bitmap_word_index(key).alias(WORD)).agg(
        matching_mask.bitwiseAND(non_matching_mask).alias(MASK)
    )
    return masks_df.where(F.col(MASK) != 0)


def _id_bit(key: str) -> Column:
    return F.expr(f"shiftleft(1L, int({quoted(key)} & 63))")
