"""Tests that token counts spliced from overlapping chunks match encoding each text in full."""

import random

import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    collect_in_id_order,
    prose,
    create_df,
    with_conflicting_columns,
)
from tests.support import values
from tillhouse.errors import InvalidOptionError
from tillhouse.llm import token_counts
from tillhouse.llm.queries import COUNTING_TOKENIZER, get_tokenizer_path
from tillhouse.llm.token_counts import count_tokens, read_tokenizer

# Fragments whose tokenization depends on the surrounding text.
TRICKY_PIECES = (
    "<|endoftext|>",
    "<|",
    "|>",
    "'ll",
    "'",
    "s",
    " ",
    "   ",
    "\n",
    "\n\n ",
    "é",
    "😀",
    "日本",
    "42",
    "the",
)


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(get_tokenizer_path(COUNTING_TOKENIZER))


@pytest.fixture
def overlaps(monkeypatch):
    """Record the overlap size used in each splicing round."""
    recorded = []
    original_splice = token_counts._spliced_counts
    monkeypatch.setattr(
        token_counts,
        "_spliced_counts",
        lambda *args: recorded.append(args[-1]) or original_splice(*args),
    )
    return recorded


def assert_exact(spark, tokenizer, texts, **options):
    reference_tokenizer = Tokenizer.from_file(
        str(get_tokenizer_path(COUNTING_TOKENIZER))
    )
    expected = [
        len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        for text in texts
    ]
    assert (
        collect_in_id_order(
            count_tokens(create_documents_df(spark, texts), tokenizer, **options),
            "n_tokens",
        )
        == expected
    )


def test_counts_edge_case_and_long_texts_in_one_round(spark, tokenizer, overlaps):
    assert_exact(spark, tokenizer, [*EDGE_CASE_TEXTS, prose(1, 200_000)])
    assert overlaps == [token_counts.OVERLAP_CHARS]


@pytest.mark.parametrize(
    ("chunk_chars", "overlap_chars"), [(80, 40), (131, 57), (20, 1)]
)
def test_handles_chunk_boundaries_in_special_tokens_contractions_and_whitespace(
    spark, tokenizer, chunk_chars, overlap_chars
):
    texts = [
        "".join(random.Random(seed).choices(TRICKY_PIECES, k=seed))
        for seed in range(400)
    ]
    assert_exact(
        spark, tokenizer, texts, chunk_chars=chunk_chars, overlap_chars=overlap_chars
    )


def test_handles_text_lengths_around_chunk_boundaries(spark, tokenizer):
    text = prose(1, 100)
    assert_exact(
        spark,
        tokenizer,
        [text[:length] for length in range(90, 270)],
        chunk_chars=100,
        overlap_chars=50,
    )


def test_overlap_grows_until_it_spans_long_word(spark, tokenizer, overlaps):
    texts = [f"{prose(1, 500)} {'ab' * 150} {prose(2, 500)}", prose(3, 500)]
    assert_exact(spark, tokenizer, texts, chunk_chars=200, overlap_chars=100)
    assert overlaps == [100, 400]


def test_text_without_word_boundaries_falls_back_to_single_chunk(spark, tokenizer):
    assert_exact(
        spark,
        tokenizer,
        ["a" * 3001, " " * 3001, "語" * 3001],
        chunk_chars=200,
        overlap_chars=50,
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(strained, tokenizer):
    rows = [(1, "one " * 99 + "end")] * 20 + [(None, "one two")]
    docs = with_conflicting_columns(create_df(strained, rows), "n_tokens")
    result = count_tokens(docs, tokenizer, chunk_chars=100, overlap_chars=50)
    assert sorted(values(result, "n_tokens")) == [2] + [100] * 20
    assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert_exact(spark, tokenizer, [])


def test_rejects_tokenizer_not_proven_safe_for_splicing():
    with pytest.raises(InvalidOptionError):
        read_tokenizer(get_tokenizer_path("word_bpe_49k.json"))
