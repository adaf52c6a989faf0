"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

import random
import struct
import unicodedata

import pytest
import tiktoken
from pyspark.sql import functions as F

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
from tillhouse.llm import bpe
from tillhouse.llm.queries import ENCODING_VOCABULARY, get_tokenizer_path

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(get_tokenizer_path(ENCODING_VOCABULARY))


def assert_matches_tiktoken(spark, vocabulary, texts):
    reference_encoder = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    decoded_df = bpe.decode(
        bpe.encode(create_documents_df(spark, texts), vocabulary), vocabulary
    )
    rows = sorted(
        decoded_df.select(
            "doc_id", bpe.unpack_ids("packed_ids"), "n_tokens", "decoded"
        ).collect()
    )
    for text, (_, token_ids, n_tokens, decoded) in zip(texts, rows, strict=True):
        assert token_ids == reference_encoder.encode_ordinary(text or "")
        assert (n_tokens, decoded) == (len(token_ids), (text or "").encode())


def test_encodes_edge_case_and_long_texts(spark, vocabulary):
    assert_matches_tiktoken(spark, vocabulary, [*EDGE_CASE_TEXTS, prose(1, 200_000)])


def test_encodes_short_and_very_long_words(spark, vocabulary):
    repeated_texts = [
        piece * count
        for piece in ("a", "ab", " ", "\n", "0", "=-", "語")
        for count in (*range(1, 70), 20_001)
    ]
    assert_matches_tiktoken(
        spark, vocabulary, [*repeated_texts, prose(1, 5000).replace(" ", "")]
    )


def test_pretokenization_matches_tiktoken_for_assigned_code_points(spark, vocabulary):
    code_points = [
        code_point
        for code_point in range(0x34000)
        if unicodedata.category(chr(code_point)) not in ("Cn", "Cs")
    ]
    texts = [
        "".join(f"{chr(code_point)}'s " for code_point in code_points[i : i + 4096])
        for i in range(0, len(code_points), 4096)
    ]
    assert_matches_tiktoken(spark, vocabulary, texts)


@pytest.mark.parametrize("seed", range(3))
def test_merges_leftmost_lowest_rank_pair_first_with_random_vocabulary(spark, seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(80)
    )
    ranks = SINGLE_BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    words = [
        "".join(rng.choices("abc", k=length))
        for length in range(1, 150)
        for _ in range(3)
    ]
    assert_matches_tiktoken(spark, bpe.Vocabulary(ranks), words)


def test_word_cache_eviction_does_not_change_token_ids(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 5)
    monkeypatch.setattr(bpe, "TEXT_BYTES_PER_QUERY", 500)
    assert_matches_tiktoken(
        spark, vocabulary, [prose(seed, 60, "abc") for seed in range(20)]
    )


def test_decode_handles_empty_non_utf8_and_invalid_ids(spark):
    # The last two values are deliberately invalid: an unknown ID and a truncated ID.
    packed_ids = [
        None,
        b"",
        struct.pack("<2I", 104, 0xFF),
        struct.pack("<2I", 104, 999),
        b"\x68\x00",
    ]
    encoded_df = create_df(
        spark, enumerate(packed_ids), "doc_id int, packed_ids binary"
    )
    decoded_df = bpe.decode(encoded_df, bpe.Vocabulary(SINGLE_BYTE_RANKS))
    assert collect_in_id_order(decoded_df, "decoded") == [
        b"",
        b"",
        b"h\xff",
        None,
        None,
    ]


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(
    spark, vocabulary
):
    docs = with_conflicting_columns(
        create_df(spark, [(None, "a text")] * 2), "packed_ids", "n_tokens", "decoded"
    )
    result_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert values(result_df, F.col("decoded").cast("string")) == ["a text"] * 2
    assert bpe.round_trip(docs, vocabulary).collect() == result_df.collect()
    assert_conflicting_columns_preserved(result_df)
    assert_matches_tiktoken(spark, vocabulary, [])


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(InvalidOptionError):
        bpe.read_vocabulary(tmp_path / "ranks")
