"""Tests that the Bloom filter prunes rows before the shuffle without changing the join result."""

import pytest

from tests.support import assert_same_rows
from tillhouse.llm import sparse
from tillhouse.sources.folders import materialize


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("max_words", "most_joined"), [(sparse.MAX_WORDS, 500), (20, 10_000), (1, 20_000)]
)
def test_matches_plain_join_for_any_bloom_filter_size(
    strained, monkeypatch, how, max_words, most_joined
):
    join_input_counts = []
    original_lookup = sparse.lookup
    monkeypatch.setattr(sparse, "MAX_WORDS", max_words)
    monkeypatch.setattr(
        sparse,
        "lookup",
        lambda df, *args: join_input_counts.append(df.count())
        or original_lookup(df, *args),
    )
    input_df = strained.range(20_000).selectExpr("nullif(id, 5) AS key", "id")
    lookup_df = materialize(
        strained.range(0, 40_000, 100).selectExpr("id AS key", "-id AS value")
    )
    result = sparse.sparse_lookup(input_df, lookup_df, "key", spread_by="id", how=how)
    assert_same_rows(result.collect(), input_df.join(lookup_df, "key", how).collect())
    assert join_input_counts[0] <= most_joined
