"""Selective joins that match a small fraction of a large table and avoid shuffling the unmatched rows.

A size-bounded Bloom filter is built from the lookup table's keys and broadcast to every task. The filter only
prunes the join's input; it never changes the result.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.session import is_broadcastable
from tillhouse.sources.folders import materialize

# Each key sets a few bits in one 64-bit word. The false positive rate is 0.5% at 4 keys per word and over 50% at 32.
BITS_PER_KEY = 4
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 32
MAX_WORDS = 1 << 20


def sparse_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str,
    spread_by: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Inner or left join `rows` to a lookup table with unique keys. A left join scans `rows` twice.

    If `spread_by` is set, hot keys are salted as in `lookup`, which takes an extra pass over the keys of `rows`.
    """

    def join_lookup(df: DataFrame) -> DataFrame:
        return (
            lookup(df, lookup_df, on, spread_by, how)
            if spread_by
            else df.join(lookup_df, on, how)
        )

    if (
        is_broadcastable(lookup_df)
        or (key_count := lookup_df.count()) > MAX_KEYS_PER_WORD * MAX_WORDS
    ):
        return join_lookup(rows)
    key_hash = F.xxhash64(on)
    word_index = F.pmod(
        F.shiftright(key_hash, 6 * BITS_PER_KEY),
        min(math.ceil((key_count + 1) / KEYS_PER_WORD), MAX_WORDS),
    )
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    ]
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_df = F.broadcast(
        materialize(
            lookup_df.groupBy(word_index.alias("_word")).agg(
                F.bit_or(key_mask).alias("_bits")
            )
        )
    )

    may_match = (word_index == F.col("_word")) & (
        key_mask.bitwiseAND(F.col("_bits")) == key_mask
    )
    joined_df = join_lookup(rows.join(bloom_df, may_match, "left_semi"))
    return (
        joined_df
        if how == "inner"
        else union_all([joined_df, rows.join(bloom_df, may_match, "left_anti")])
    )
