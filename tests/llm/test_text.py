"""Tests that the vectorised helpers match row-by-row reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, words_of
from tests.support import values
from tillhouse.llm.arrays import Lists
from tillhouse.llm.columns import sanitize_text
from tillhouse.llm.tasks import iter_chunk_slices, tree_sum
from tillhouse.llm.text import Words, encode_characters, hash_shingles

TEXTS = st.lists(
    st.text("ab\x00é日 \n\t", max_size=40) | st.sampled_from(EDGE_CASE_TEXTS[1:]),
    min_size=1,
    max_size=8,
)


def make_sliced_array(texts):
    """Return an Arrow array with a non-zero buffer offset, like a chunk sliced from a batch."""
    return pa.array(["before", *texts, "after"])[1:-1]


def assert_one_to_one(items, hashes):
    pairs = {
        pair
        for row in zip(items, hashes, strict=True)
        for pair in zip(*row, strict=True)
    }
    assert (
        len(pairs)
        == len({item for item, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    assert_one_to_one(map(words_of, texts), Words.of(make_sliced_array(texts)).hashes())


@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_iff_shingles_are_equal(texts, length):
    word_lists = map(words_of, texts)
    shingles = [
        [
            tuple(words[pos : pos + length])
            for pos in range(max(len(words) - length + 1, 1))
        ]
        for words in word_lists
    ]
    assert_one_to_one(
        shingles, hash_shingles(Words.of(make_sliced_array(texts)).hashes(), length)
    )


@given(TEXTS)
def test_lines_span_words_between_line_breaks(texts):
    starts, stops = Words.of(make_sliced_array(texts)).lines()
    expected = [
        [len(words) for line in text.split("\n") if (words := words_of(line))]
        for text in texts
    ]
    assert starts.holding(stops - starts.values).to_arrow().to_pylist() == expected


@given(TEXTS)
def test_character_encoding_round_trips(texts):
    alphabet, indices = encode_characters(make_sliced_array(texts))
    assert ["".join(map(chr, alphabet.view("<u4")[row])) for row in indices] == texts


@given(st.lists(st.lists(st.integers(0, 3)), min_size=1))
def test_lists_are_counted_and_summed_row_by_row(rows):
    lists = Lists.from_arrow(pa.array(rows, pa.list_(pa.int64())))
    distinct, counts = lists.counted()
    assert [dict(zip(*row)) for row in zip(distinct, distinct.holding(counts))] == list(
        map(Counter, rows)
    )
    assert lists.reduce().tolist() == list(map(sum, rows))
    assert Lists.from_bytes(lists.to_bytes(), np.int64).to_arrow().to_pylist() == rows


@pytest.mark.parametrize(
    ("max_rows", "bounds"),
    [(9, [(0, 2), (2, 3), (3, 6)]), (2, [(0, 2), (2, 3), (3, 5), (5, 6)])],
)
def test_chunks_respect_limits_except_for_single_oversized_text(max_rows, bounds):
    texts = pa.array(["ab", "cd", "a long one", "", "", "efgh"])
    assert [
        (chunk.start, chunk.stop) for chunk in iter_chunk_slices(texts, 4, max_rows)
    ] == bounds


def test_multilevel_tree_sum_adds_each_row_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "300")
    numbers = session.range(1000, numPartitions=20)
    total = tree_sum(
        numbers, lambda batch: np.bincount(batch["id"], minlength=1000), 1000
    )
    assert total.tolist() == [1] * 1000


def test_invalid_utf8_becomes_replacement_character(spark):
    # Deliberately append a byte that is invalid in UTF-8.
    corrupted_df = create_documents_df(spark, ["a"]).selectExpr(
        "concat(text, string(X'FF')) AS text"
    )
    assert values(corrupted_df, sanitize_text("text")) == ["a�"]
