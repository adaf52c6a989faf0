"""Tests that source targets follow the weights and rounding preserves source totals and sampling probabilities."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_df,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_proportion_close, collect_by_key, values
from tillhouse.llm.mixing import apply_mix, cyclic_weights, plan_mix

TOKEN_COUNT_SCHEMA = "doc_id bigint, source string, tokens bigint"
TEXT_SCHEMA = "doc_id bigint, source string, text string"


def build_mix_plan(spark, sizes, weights, num_partitions=3, **options):
    """Return the sorted mix plan rows for documents given as (source, size) pairs."""
    docs = create_df(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(sizes)],
        TOKEN_COUNT_SCHEMA,
    ).repartition(num_partitions)
    weights_df = create_df(spark, weights.items(), "source string, weight double")
    return sorted(plan_mix(docs, weights_df, size=F.col("tokens"), **options).collect())


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = create_df(
        spark,
        [(source,) for source in ("b", None, "é", "B", "a10", "a2", "b", "")],
        "source string",
    )
    weights = collect_by_key(cyclic_weights(docs, [3, 1, 2]), "source", "weight")
    assert weights == {"": 3, "B": 1, "a10": 2, "a2": 3, "b": 1, "é": 2, None: 3}


@pytest.mark.parametrize(
    ("weights", "total_share", "targets"),
    [
        ({"a": 1, "b": 1, None: 3}, 0.05, [10, 10, 30]),
        # Redistributing the excess from source a pushes source b to its cap too.
        ({"a": 6, "b": 1, None: 3}, 1.6, [20, 380, 1200]),
        ({"a": 1, "b": 1, None: 1}, 9.0, [20, 380, 1600]),
        ({"a": -1, None: 2, "absent": 5}, 1.0, [0, 0, 1000]),
        ({"a": None, "b": float("nan")}, 1.0, [0, 0, 0]),
    ],
)
def test_excess_over_cap_is_redistributed_by_weight(
    spark, weights, total_share, targets
):
    plan = build_mix_plan(
        spark, [("a", 10), ("b", 190), (None, 800)], weights, total_share=total_share
    )
    assert [row.target for row in plan] == pytest.approx(targets)


@pytest.mark.parametrize(("session", "fan_in"), [("spark", 128), ("strained", 4)])
def test_source_totals_are_within_half_a_document_of_target(request, session, fan_in):
    rng = random.Random(1)
    sizes = [
        (rng.choice(["hot"] * 6 + ["b", "c", None]), int(rng.paretovariate(2) * 50))
        for _ in range(3000)
    ]
    weights = {"hot": 3, "b": 1, "c": 0.2, None: 0.7}
    rows_by_source = defaultdict(list)
    for row in build_mix_plan(
        request.getfixturevalue(session), sizes, weights, fan_in=fan_in
    ):
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            and row.taken == row.copies * row.size
        )
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )


def test_sampling_probability_is_independent_of_document_size(spark):
    plan = build_mix_plan(
        spark, [("a", size) for size in (1, 30, 1000)] * 4000, {"a": 1}, total_share=0.3
    )
    for sampled_count in Counter(row.size for row in plan if row.copies).values():
        assert_proportion_close(sampled_count, 4000, 0.3)


def test_plan_depends_on_seed_but_not_partitioning(spark):
    def build_plan(num_partitions, seed):
        return build_mix_plan(
            spark,
            [("a", 5)] * 1000,
            {"a": 1},
            num_partitions,
            total_share=1.25,
            seed=seed,
        )

    assert build_plan(1, 0) == build_plan(7, 0) != (reseeded_plan := build_plan(7, 1))
    assert Counter(row.copies for row in reseeded_plan) == {1: 750, 2: 250}


def test_size_defaults_to_full_text_word_count(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 500_000]
    docs = create_df(
        spark, [(doc_id, None, text) for doc_id, text in enumerate(texts)], TEXT_SCHEMA
    )
    plan = collect_by_key(
        plan_mix(docs, cyclic_weights(docs, [1])), "doc_id", "size", "copies"
    )
    assert plan == {
        doc_id: (len(words_of(text)), int(bool(words_of(text))))
        for doc_id, text in enumerate(texts)
    }


def test_mix_follows_plan_with_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a", "one"),
        (1, "a", "one"),
        (None, None, "no id"),
        *[(n, "a", f"text{n}") for n in range(2, 12)],
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, TEXT_SCHEMA), "size", "weight", "origin"
    )
    plan = plan_mix(docs, cyclic_weights(docs, [1]), total_share=1.5)
    mixed_df = apply_mix(docs, plan)
    assert plan.count() == len(rows) and mixed_df.columns == docs.columns
    assert Counter(values(mixed_df, "doc_id")) == Counter(
        row.doc_id for row in plan.collect() for _ in range(row.copies)
    )
    assert values(mixed_df, "doc_id").count(None) == 2
    assert_conflicting_columns_preserved(mixed_df)


def test_empty_input_returns_empty_mix(spark):
    docs = create_df(spark, [], TEXT_SCHEMA)
    assert apply_mix(docs, plan_mix(docs, cyclic_weights(docs, [1]))).isEmpty()
