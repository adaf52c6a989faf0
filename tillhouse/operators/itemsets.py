"""Exact frequent itemset mining for baskets of any size.

Infrequent items are pruned first, and identical baskets are then merged into one weighted basket. Itemsets grow
one item per level: within a basket, two frequent itemsets that differ only in their last item form a candidate.
Two optimizations limit the cost of large baskets:

- An itemset in `min_count` baskets must occur in at least one outside the `min_count` - 1 largest. Those
  are therefore excluded from candidate generation: each item has a bitmask of the excluded baskets that
  contain it, and an itemset's support among them is the bit count of the AND of its items' masks.
- Any other large basket is split into blocks of about `block_size` items that are expanded in different tasks.

Which baskets are classified as large affects only how the work is partitioned, never the counts.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import InvalidOptionError
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.session import create_report_df, get_shuffle_partitions
from tillhouse.sources.folders import materialize

BLOCK_SIZE = 256
# Approximate number of items sampled per block to estimate a basket's size.
_SAMPLED_PER_BLOCK = 8
_MASK_BITS = 63


@dataclass(frozen=True)
class Baskets:
    """Baskets prepared for frequent itemset mining.

    `count` is the total number of baskets, `set_aside` the number of large baskets tracked by bitmask, and
    `split` the number of remaining large baskets, which are expanded block by block.

    `blocks` has one row per `block` of each basket, with the block's sorted items in `rest` and the basket's
    block count in `blocks`. A large basket has a `basket` id, and a non-zero `bit` if it is tracked by bitmask.
    """

    blocks: DataFrame
    min_count: int
    count: int
    set_aside: int
    split: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        item_column: str,
        min_count: int,
        block_size: int = BLOCK_SIZE,
    ) -> "Baskets":
        """Group rows into baskets by `keys`, which must be non-null. Each item counts once per basket."""
        if min_count < 1:
            raise InvalidOptionError("A frequent set must be in at least one basket.")
        basket_items_df = materialize(
            rows.select(*keys, F.col(item_column).alias("item"))
        )
        large_baskets_df = _find_large_baskets(basket_items_df, keys, block_size)
        large_baskets_df = materialize(
            large_baskets_df.withColumn("basket", -1 - F.monotonically_increasing_id())
        )
        large_count = large_baskets_df.count()
        masked_count = min(large_count, min_count - 1, _MASK_BITS)
        if large_count:
            basket_items_df = lookup(
                basket_items_df,
                _assign_basket_bits(large_baskets_df, keys, masked_count),
                keys,
            ).fillna({"blocks": 1, "bit": 0})
        else:
            basket_items_df = basket_items_df.selectExpr(
                "*", "bigint(NULL) AS basket", "1 AS blocks", "0L AS bit"
            )
        blocks_df = materialize(
            basket_items_df.groupBy(*keys, "basket", "blocks", "bit", _item_block())
            .agg(F.sort_array(F.collect_set("item")).alias("rest"))
            .drop(*keys)
            .withColumn("block_id", F.monotonically_increasing_id())
        )
        basket_count = blocks_df.where("blocks = 1").count() + large_count
        return cls(
            blocks_df,
            min_count,
            basket_count,
            masked_count,
            split=large_count - masked_count,
        )

    @cached_property
    def items(self) -> DataFrame:
        """Each `item` that occurs in at least `min_count` baskets, with its `basket_count` and `mask`."""
        by_item = self.blocks.select(F.explode("rest").alias("item"), "bit").groupBy(
            "item"
        )
        counts_df = by_item.agg(
            F.count("*").alias("basket_count"), F.bit_or("bit").alias("mask")
        )
        return materialize(counts_df.where(F.col("basket_count") >= self.min_count))

    def frequent_sets(self, max_size: int | None = None) -> DataFrame:
        """Return the itemsets of two or more `items`, sorted ascending, with a `basket_count` of at least `min_count`."""
        blocks_df = self._reduced()
        levels = []
        for size in itertools.count(2):
            candidates_df = (
                self._candidates(blocks_df)
                if size == max_size
                else materialize(self._candidates(blocks_df))
            )
            frequent_df = self._counted(candidates_df, size).where(
                F.col("basket_count") >= self.min_count
            )
            levels.append(materialize(frequent_df))
            # A frequent itemset at the next level requires size + 1 frequent subsets at this level.
            if size == max_size or levels[-1].count() < size + 1:
                return union_all(levels)
            blocks_df = materialize(
                _build_next_level_blocks(
                    lookup(
                        candidates_df, levels[-1], "items", "basket", how="left_semi"
                    ),
                    size,
                )
            )

    def _reduced(self) -> DataFrame:
        """Return the blocks that can form a pair, pruned to frequent items, with a `weight` and an empty `prefix`."""
        can_pair = "blocks > 1 OR size(rest) > 1"
        block_items_df = self.blocks.where(f"bit = 0 AND ({can_pair})").withColumn(
            "item", F.explode("rest")
        )
        weighted_blocks_df = (
            lookup(
                block_items_df,
                self.items.select("item"),
                "item",
                "block_id",
                how="left_semi",
            )
            .groupBy("block_id", "basket", "blocks", "block")
            .agg(F.sort_array(F.collect_list("item")).alias("rest"))
            .where(can_pair)
            .groupBy("basket", "blocks", "block", "rest")
            .agg(F.count("*").alias("weight"))
        )
        initial_columns = {
            "basket": F.coalesce("basket", F.monotonically_increasing_id()),
            "prefix": F.slice("rest", 1, 0),
        }
        return materialize(weighted_blocks_df.withColumns(initial_columns))

    def _candidates(self, blocks_df: DataFrame) -> DataFrame:
        """Generate each basket's candidates by extending each `prefix` with item pairs from within and across blocks."""
        exploded_df = blocks_df.select("*", F.posexplode("rest").alias("place", "one"))
        pairs_df = exploded_df.withColumn(
            "other", F.expr("explode(slice(rest, place + 2, size(rest)))")
        )
        if self.split:
            later_blocks_df = blocks_df.where("blocks > 1").selectExpr(
                "basket", "prefix", "block AS later", "rest AS others"
            )
            cross_block_df = (
                blocks_df.where("block + 1 < blocks")
                .withColumn("later", F.expr("explode(sequence(block + 1, blocks - 1))"))
                .join(later_blocks_df, ["basket", "prefix", "later"])
                .repartition(
                    get_shuffle_partitions(blocks_df.sparkSession),
                    "basket",
                    "prefix",
                    "block",
                    "later",
                )
                .withColumn("one", F.explode("rest"))
            )
            pairs_df = union_all(
                [pairs_df, cross_block_df.withColumn("other", F.explode("others"))]
            )
        items_sql = "prefix || array(least(one, other), greatest(one, other)) AS items"
        return pairs_df.selectExpr("basket", "blocks", "weight", items_sql)

    def _counted(self, candidates_df: DataFrame, size: int) -> DataFrame:
        """Compute the `basket_count` of each candidate of `size` items, including baskets tracked by bitmask."""
        counts_df = candidates_df.groupBy("items").agg(
            F.sum("weight").alias("basket_count")
        )
        if not self.set_aside:
            return counts_df
        counts_df = counts_df.where(
            F.col("basket_count") + self.set_aside >= self.min_count
        )
        exploded_df = materialize(counts_df).withColumn("item", F.explode("items"))
        return (
            lookup(exploded_df, self.items.select("item", "mask"), "item", how="inner")
            .groupBy("items")
            .agg(
                F.expr(
                    f"IF(count(*) = {size}, max(basket_count) + bit_count(bit_and(mask)), 0) AS basket_count"
                )
            )
        )


def _find_large_baskets(
    basket_items_df: DataFrame, keys: Sequence[str], block_size: int
) -> DataFrame:
    """Find the baskets estimated to need multiple `blocks`. Hash-based sampling is unaffected by duplicate rows."""
    stride = max(1, block_size // _SAMPLED_PER_BLOCK)
    sampled_df = basket_items_df.where(
        F.xxhash64(*keys, "item") % stride == 0
    ).distinct()
    block_count = F.ceil(F.count("*") * stride / block_size).cast("int")
    return (
        sampled_df.groupBy(*keys).agg(block_count.alias("blocks")).where("blocks > 1")
    )


def _assign_basket_bits(
    large_baskets_df: DataFrame, keys: Sequence[str], masked_count: int
) -> DataFrame:
    """Assign a unique `bit` to each of the `masked_count` largest baskets. The count never exceeds the mask width."""
    largest_df = (
        large_baskets_df.orderBy(F.desc("blocks"), *keys)
        .select(*keys)
        .limit(masked_count)
    )
    basket_bits = [
        (*basket, 1 << index) for index, basket in enumerate(largest_df.collect())
    ]
    basket_bits_df = create_report_df(
        large_baskets_df.sparkSession,
        basket_bits,
        f"{largest_df.schema.toDDL()}, bit bigint",
    )
    return materialize(large_baskets_df.join(basket_bits_df, list(keys), "left"))


def _item_block() -> Column:
    return F.expr("int(pmod(xxhash64(item), blocks)) AS block")


def _build_next_level_blocks(frequent_df: DataFrame, size: int) -> DataFrame:
    """Build the next level's blocks by grouping the last items of each basket's frequent itemsets by `prefix`."""
    return (
        frequent_df.withColumns(
            {
                "prefix": F.slice("items", 1, size - 1),
                "item": F.element_at("items", size),
            }
        )
        .groupBy("basket", "blocks", "weight", "prefix", _item_block())
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
        .where("blocks > 1 OR size(rest) > 1")
    )
