"""Test shared operators against plain Python or Spark on skewed data, where one key has at least a third of the rows."""

import itertools
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_by_key,
    largest_partition_share,
    get_physical_plan,
    values,
)
from tillhouse.operators import ids, ordered
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedupe import (
    deduplicate_by_id,
    count_copies,
    get_latest_per_key,
    merge_duplicates,
)
from tillhouse.operators.frames import repeat_rows
from tillhouse.operators.itemsets import Baskets
from tillhouse.operators.joins import as_of_join, flag_orphan_keys, lookup
from tillhouse.operators.quantiles import compute_exact_quantiles
from tillhouse.operators.sampling import sample_exactly
from tillhouse.operators.skew import HotKeys
from tillhouse.session import create_report_df
from tillhouse.sources.folders import materialize

EXTREME_IDS = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]


@pytest.fixture(scope="module")
def skewed(strained):
    """Return a skewed DataFrame in which key 7 and the null key each account for a third of the rows."""
    rng = random.Random(1)
    rows = [
        (row_id, (7, None, rng.randrange(200))[row_id % 3], rng.randrange(40))
        for row_id in range(6_000)
    ]
    return materialize(
        create_report_df(strained, rows, "id bigint, key bigint, day int")
    )


def test_merge_duplicates_takes_minimum_of_each_column(spark):
    rows = [
        (1, None, 5),
        (1, "b", None),
        (1, "B", 9),
        (2, None, None),
        (3, "", 1),
        (3, " ", 1),
    ]
    merged_df = merge_duplicates(
        create_report_df(spark, rows, "id int, text string, number int"),
        "id",
        rows=F.count("*"),
    )
    assert_same_rows(
        merged_df.collect(), [(1, "B", 5, 3), (2, None, None, 1), (3, "", 1, 2)]
    )


def test_latest_per_key_takes_all_columns_from_latest_row(spark):
    versions = [(1, 2, 1, None), (1, 1, 9, "old"), (1, 2, 0, "tie")]
    df = create_report_df(spark, versions, "key int, day int, id int, note string")
    assert get_latest_per_key(df, ["key"], ["day", "id"]).collect() == [(1, 2, 1, None)]


def test_id_stats_handle_dense_sparse_and_null_ids(spark):
    id_values = [*range(-200, 200), *range(100), *EXTREME_IDS * 3, None, None]
    df = create_report_df(
        spark, [(row_id, 2) for row_id in id_values], "id bigint, weight int"
    )
    stats_df = ids.compute_id_stats(df, "id", added=["weight"])
    assert stats_df.collect() == [
        (
            len(id_values),
            len(set(id_values)) - 1,
            -(2**63),
            2**63 - 1,
            2 * len(id_values),
        )
    ]
    assert ids.compute_id_stats(df.limit(0), "id").collect() == [(0, 0, None, None)]


def test_duplicate_masks_have_no_false_negatives_and_are_exact_up_to_two_copies(spark):
    counts_by_word = dict(enumerate(itertools.product(range(6), repeat=3), -100))
    bit_positions = (0, 31, 63)
    rows = [
        (word * 64 + bit,)
        for word, counts in counts_by_word.items()
        for bit, count in zip(bit_positions, counts)
        for _ in range(count)
    ]
    masks = collect_by_key(
        ids.build_duplicate_masks(create_report_df(spark, rows, "id bigint"), "id"),
        ids.WORD,
        ids.MASK,
    )
    for word, counts in counts_by_word.items():
        flagged_bits = {bit for bit in range(64) if masks.get(word, 0) >> bit & 1}
        duplicate_bits = {bit for bit, count in zip(bit_positions, counts) if count > 1}
        assert (
            flagged_bits == duplicate_bits
            if max(counts) <= 2
            else flagged_bits >= duplicate_bits
        )


@pytest.mark.parametrize(("repeat_every", "is_broadcast"), [(1_000, True), (1, False)])
def test_deduplication_broadcasts_only_when_duplicates_are_few(
    spark, repeat_every, is_broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    unique_df = session.range(20_000).selectExpr("xxhash64(id) AS key", "id")
    input_df = materialize(unique_df.union(unique_df.where(f"id % {repeat_every} = 0")))
    deduplicated_df = deduplicate_by_id(input_df, "key", count_copies, copies=F.lit(1))
    assert ("BroadcastHashJoin" in get_physical_plan(deduplicated_df)) == is_broadcast
    assert_same_rows(deduplicated_df.collect(), count_copies(input_df).collect())


def test_detects_only_hot_keys(skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    assert set(values(skewed.where(hot_keys.pieces() > 1), "key")) == {7, None}
    assert not HotKeys.find(skewed, ["id"])
    assert not HotKeys.find(skewed.limit(0), ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(strained, skewed, how):
    lookup_df = strained.range(100).selectExpr("int(id) AS key", "id * 2 AS found")
    assert_same_rows(
        lookup(skewed, lookup_df, "key", "id", how).collect(),
        skewed.join(lookup_df, "key", how).collect(),
    )


def test_salted_lookup_spreads_hot_keys_across_partitions(strained, skewed):
    lookup_df = strained.range(200).toDF("key")
    assert largest_partition_share(skewed.join(lookup_df, "key", "left")) >= 1 / 3
    assert (
        largest_partition_share(lookup(skewed, lookup_df, "key", spread_by="id"))
        < 1 / 3
    )


def test_flags_orphan_keys_but_not_nulls(strained):
    parent_keys = set(EXTREME_IDS[::2])
    child_df = create_report_df(
        strained, [(key,) for key in [*EXTREME_IDS, 1, None]], "id bigint"
    )
    parent_df = create_report_df(
        strained, [(key,) for key in [*parent_keys, *parent_keys]], "id bigint"
    )
    flags = collect_by_key(
        flag_orphan_keys(child_df, parent_df, "id", "is_unknown"), "id", "is_unknown"
    )
    assert flags == {
        None: False,
        1: True,
        **{key: key not in parent_keys for key in EXTREME_IDS},
    }


def test_as_of_join_takes_the_latest_state_on_or_before_each_row(strained, skewed):
    states = [(key, day, f"{key}/{day}") for key in (7, 8, 9) for day in (5, 6, 30)]
    states_df = create_report_df(
        strained, states, "key bigint, since int, state string"
    )
    joined_df = as_of_join(skewed, states_df, ["key"], "day", "since", spread_by="id")
    expected = {
        row.id: max(
            (state for state in states if state[0] == row.key and state[1] <= row.day),
            default=[None],
        )[-1]
        for row in skewed.collect()
    }
    assert collect_by_key(joined_df, "id", "state") == expected
    assert largest_partition_share(joined_df) < 1 / 3


def test_skew_aware_window_columns_match_native_window(skewed):
    ordered_window = Window.partitionBy("key").orderBy("day", "id")
    key_window = Window.partitionBy("key")
    expected_cols = [
        F.sum("day").over(ordered_window),
        F.sum("day").over(key_window),
        F.lag("id").over(ordered_window),
        F.lead("id").over(ordered_window),
    ]
    actual_df = ordered.with_window_columns(
        skewed,
        HotKeys.find(skewed, ["key"]),
        ["day", "id"],
        so_far=ordered.running_sum("day"),
        overall=ordered.total("day"),
        before=ordered.lag_value("id"),
        after=ordered.lead_value("id"),
    )
    assert_same_rows(actual_df.collect(), skewed.select("*", *expected_cols).collect())


def test_row_numbers_follow_sort_order_within_each_group(skewed):
    df = skewed.withColumn("part", F.expr("IF(key = 7, NULL, id % 2)"))
    groups = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: (-row.day, row.id)):
        groups[row.part].append(row.id)
    expected = {
        row_id: (position, len(group))
        for group in groups.values()
        for position, row_id in enumerate(group, 1)
    }
    numbered_df = ordered.with_row_number(df, [F.desc("day"), "id"], by=["part"])
    assert collect_by_key(numbered_df, "id", "position", "total_rows") == expected


def test_ntile_from_rank_matches_native_ntile(spark):
    ranks_df = spark.range(1, 24).selectExpr(
        "id AS size", "explode(sequence(1, id)) AS rank"
    )
    expected = F.ntile(5).over(Window.partitionBy("size").orderBy("rank"))
    assert set(
        values(
            ranks_df,
            ordered.ntile_from_rank(F.col("rank"), F.col("size"), 5) == expected,
        )
    ) == {True}


def test_exact_quantiles_interpolate_like_numpy(skewed):
    df = skewed.withColumn("price", F.expr("CAST(day * id % 1000 AS DECIMAL(18, 2))"))
    groups = defaultdict(list)
    for row in df.collect():
        groups[row.key].append(float(row.price))
    quantiles_df = compute_exact_quantiles(
        df, HotKeys.find(df, ["key"]), "price", low=0.25, high=0.75
    )
    expected = {
        key: tuple(map(Decimal, np.quantile(prices, [0.25, 0.75])))
        for key, prices in groups.items()
    }
    assert collect_by_key(quantiles_df, "key", "low", "high") == expected


@pytest.mark.parametrize("size", [0, 1, 700, 3_000])
@pytest.mark.parametrize("power", [1, 4])
def test_exact_sample_selects_smallest_draws_even_when_non_uniform(spark, size, power):
    sample_df = sample_exactly(
        spark.range(3_000), 3_000, size, F.pow(F.col("id") / 3_000, power), ["id"]
    )
    assert sorted(values(sample_df, "id")) == list(range(size))


def test_repeat_rows_handles_counts_spanning_multiple_blocks(spark):
    counts = {"once": 1, "one block": 10, "several blocks": 25}
    repeated_df = repeat_rows(
        create_report_df(spark, counts.items(), "name string, times bigint"),
        "times",
        "number",
        block=10,
    )
    assert_same_rows(
        repeated_df.collect(),
        [(name, i + 1) for name, count in counts.items() for i in range(count)],
    )


@pytest.mark.parametrize("edges_in_memory", [30, 10_000])
def test_connected_components_of_long_chain_star_and_cycle(spark, edges_in_memory):
    chain = random.Random(1).sample(range(-150, 150), 300)
    star = range(1_000, 1_200)
    cycle = [2**63 - 1, 5_000, 5_001]
    edges = [*itertools.pairwise(chain), *itertools.pairwise(cycle * 2), (7_000, 7_000)]
    edges += [(1_100, node) for node in star]
    components_df = connected_components(
        create_report_df(spark, edges, "a bigint, b bigint"), edges_in_memory
    )
    expected = {
        node: (min(group), len(group))
        for group in (chain, star, cycle)
        for node in group
    }
    assert (
        collect_by_key(components_df, "node", "component", "component_size") == expected
    )


@pytest.mark.parametrize(
    ("block_size", "set_aside", "has_split"),
    [(256, 0, False), (15, 2, False), (4, 3, True)],
    ids=str,
)
def test_frequent_itemsets_match_brute_force_counts(
    spark, block_size, set_aside, has_split
):
    rng = random.Random(2)
    min_count = 4
    baskets = [set(rng.sample(range(12), rng.randint(1, 6))) for _ in range(40)]
    baskets += [set(range(60)), {*range(6), *range(100, 140)}]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ] * 2
    df = create_report_df(spark, rows, "receipt int, article bigint")

    prepared = Baskets.of(df, ["receipt"], "article", min_count, block_size)
    assert (prepared.count, prepared.set_aside, prepared.split > 0) == (
        len(baskets),
        set_aside,
        has_split,
    )
    subsets = (
        items
        for size in range(2, 13)
        for items in itertools.combinations(range(12), size)
    )
    counts = [
        (list(items), sum(basket.issuperset(items) for basket in baskets))
        for items in subsets
    ]
    assert_same_rows(
        prepared.frequent_sets().collect(),
        [row for row in counts if row[1] >= min_count],
    )


def test_frequent_itemset_counts_are_exact_for_large_baskets(spark):
    rng = random.Random(4)
    baskets = [
        {*rng.sample(range(10, 12_000), 996), *range(i % 2, 4 + i % 2)}
        for i in range(40)
    ]
    basket_ids_by_item = defaultdict(set)
    for basket_id, basket in enumerate(baskets):
        for item in basket:
            basket_ids_by_item[item].add(basket_id)
    frequent = {
        item: basket_ids
        for item, basket_ids in basket_ids_by_item.items()
        if len(basket_ids) >= 10
    }
    itemsets, expected = {
        (item,): basket_ids for item, basket_ids in frequent.items()
    }, []
    while itemsets:
        candidates = {
            (*prefix, item): itemsets[prefix] & frequent[item]
            for prefix in itemsets
            for item in frequent
            if item > prefix[-1]
        }
        itemsets = {
            items: basket_ids
            for items, basket_ids in candidates.items()
            if len(basket_ids) >= 10
        }
        expected += [
            (list(items), len(basket_ids)) for items, basket_ids in itemsets.items()
        ]

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = create_report_df(spark, rows, "receipt int, article int")
    assert_same_rows(
        Baskets.of(df, ["receipt"], "article", 10).frequent_sets().collect(), expected
    )
