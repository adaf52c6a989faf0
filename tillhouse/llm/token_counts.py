"""Exact token counts, with long documents encoded in overlapping chunks across executors.

Tokens near a chunk's edges can be wrong, so adjacent chunks are spliced inside their overlap.
An offset is a stable boundary if both chunks start a pre-tokenizer word there, at least `guard` characters from
either edge. This is exact for byte-level BPE: merges never cross words, the split pattern has no lookbehind,
and neither it nor a special token looks ahead more than `guard` characters. The left chunk is therefore correct up
to the boundary, and the right chunk, which starts a new word there, is correct from the boundary on.

If an overlap has no stable boundary, e.g. inside a very long word, the document is re-chunked with wider overlaps.
"""

import json
import os
from bisect import bisect_left
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from tillhouse.errors import InvalidOptionError
from tillhouse.llm.arrays import Lists
from tillhouse.llm.columns import restore_columns, set_aside, sanitize_text
from tillhouse.llm.tasks import (
    ChunkFunction,
    chunked_arrow_udf,
    iter_chunk_slices,
    chunked_arrow_udf_with_setup,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.sources.folders import materialize

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
CHUNK_GROWTH_FACTOR = 4
# Maximum lookahead of the split pattern past the end of a word, for a contraction or a run of whitespace.
PATTERN_LOOKAHEAD = 3
# An encoding uses about 100 bytes per token, so keep encode batches small.
ENCODE_BATCH_BYTES = 1 << 17
# Texts that fit in one chunk are counted in large batches, which makes word deduplication more effective.
WORD_DEDUP_BATCH_BYTES = 1 << 24

_BOUNDARIES = pa.map_(pa.int32(), pa.int32())
_SUMMARY = pa.struct(
    {"tokens": pa.int64(), "before": _BOUNDARIES, "after": _BOUNDARIES}
)


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A byte-level tokenizer definition for the `tokenizers` library whose chunks can be spliced safely."""

    definition: str
    guard: int

    def load(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        return tokenizer


def read_tokenizer(path: str | Path) -> ByteLevelTokenizer:
    """Read a tokenizer's JSON file. The definition is serialized with the tasks, so executors don't need the file."""
    definition = Path(path).read_text("utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    is_context_sensitive = any(
        token[flag]
        for token in added_tokens
        for flag in ("lstrip", "rstrip", "single_word")
    )
    spans_words = any(" " in token["content"] for token in added_tokens)
    if (
        not is_plain
        or is_context_sensitive
        or spans_words
        or config["normalizer"]
        or config["model"].get("dropout")
    ):
        raise InvalidOptionError(
            f"{path} isn't a plain byte-level tokenizer, so its chunks can't be spliced safely."
        )
    max_added_length = max((len(token["content"]) for token in added_tokens), default=0)
    return ByteLevelTokenizer(definition, guard=PATTERN_LOOKAHEAD + max_added_length)


def count_tokens(
    docs: DataFrame,
    tokenizer: ByteLevelTokenizer,
    text: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add `n_tokens`, the token count of the full text, without inserting special tokens, truncating or padding.

    Preserves all rows; null or empty text has 0 tokens. A special token that appears in the text counts as one
    token. Texts longer than `chunk_chars` are encoded in chunks, and their duplicates are encoded only once.
    `chunk_chars` and `overlap_chars` only affect how the work is split, never the counts.
    """
    if not 0 < overlap_chars <= chunk_chars // 2:
        raise InvalidOptionError(
            "overlap_chars must be positive and at most half of chunk_chars."
        )
    texts_df = set_aside(docs, text=sanitize_text(text))
    is_long = F.length("text") > chunk_chars
    count_udf = chunked_arrow_udf_with_setup(
        lambda: _make_token_counter(tokenizer),
        "bigint",
        max_bytes=WORD_DEDUP_BATCH_BYTES,
        max_rows=WORD_DEDUP_BATCH_BYTES,
    )
    short_counts_df = texts_df.where(~is_long).withColumn("tokens", count_udf("text"))
    long_texts_df = texts_df.where(is_long).withColumn("digest", F.sha2("text", 256))
    long_counts_df = lookup(
        long_texts_df,
        _count_long_text_tokens(long_texts_df, tokenizer, chunk_chars, overlap_chars),
        "digest",
    )
    return restore_columns(
        union_all([short_counts_df, long_counts_df]), docs, n_tokens=F.col("tokens")
    )


def _make_token_counter(tokenizer: ByteLevelTokenizer) -> ChunkFunction:
    """Build a counter for short texts. No token spans a space after visible ASCII, so words can be deduplicated."""
    encode = tokenizer.load().encode_batch_fast

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        text_bytes = Lists.from_bytes(texts)
        data = text_bytes.values
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
        )
        is_start[text_bytes.offsets] = True
        starts = np.flatnonzero(is_start)
        words = Lists(data, starts).to_bytes().cast(pa.string()).dictionary_encode()
        word_batches = (
            words.dictionary[row_slice].to_pylist()
            for row_slice in iter_chunk_slices(words.dictionary, ENCODE_BATCH_BYTES)
        )
        token_counts = np.array(
            [
                len(encoding)
                for batch in word_batches
                for encoding in encode(batch, add_special_tokens=False)
            ],
            np.int64,
        )
        return pa.array(
            Lists(
                token_counts[words.indices.to_numpy()],
                np.searchsorted(starts, text_bytes.offsets),
            ).reduce()
        )

    return count_batch_tokens


def _count_long_text_tokens(
    long_texts_df: DataFrame, tokenizer: ByteLevelTokenizer, size: int, overlap: int
) -> DataFrame:
    """Count `tokens` per `digest`. Retries grow the chunks and overlaps, so at worst a text becomes a single chunk."""
    pending_df, aligned_dfs = long_texts_df, []
    while True:
        counts_df = materialize(_spliced_counts(pending_df, tokenizer, size, overlap))
        aligned_dfs.append(counts_df.where("is_aligned").select("digest", "tokens"))
        unaligned_df = counts_df.where("NOT is_aligned").select("digest")
        if unaligned_df.isEmpty():
            return union_all(aligned_dfs)
        pending_df = lookup(long_texts_df, unaligned_df, "digest", how="inner")
        size = size * CHUNK_GROWTH_FACTOR
        overlap = overlap * CHUNK_GROWTH_FACTOR


def _spliced_counts(
    texts: DataFrame, tokenizer: ByteLevelTokenizer, size: int, overlap: int
) -> DataFrame:
    """Count `tokens` per digest. A count is valid only if `is_aligned`, i.e. every overlap had a stable boundary."""

    def split_into_chunks(batch: pa.Array) -> pa.Array:
        chunks = [
            [
                text[start : start + size]
                for start in range(0, max(len(text) - overlap, 1), size - overlap)
            ]
            for text in batch.to_pylist()
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    summarise_udf = chunked_arrow_udf_with_setup(
        lambda: _make_chunk_summariser(tokenizer, size, overlap),
        "tokens bigint, before map<int, int>, after map<int, int>",
        max_bytes=ENCODE_BATCH_BYTES,
    )
    chunked_df = texts.select(
        "digest",
        chunked_arrow_udf(split_into_chunks, "array<string>")("text").alias("pieces"),
    )
    # The deduplication shuffle also distributes each document's chunks across tasks.
    distinct_chunks_df = chunked_df.select(
        "digest", F.posexplode("pieces").alias("chunk_no", "chunk")
    ).distinct()
    summaries_df = distinct_chunks_df.select(
        "digest", "chunk_no", summarise_udf("chunk").alias("own")
    )
    chunk_pairs_df = summaries_df.withColumn(
        "next", F.lead("own").over(Window.partitionBy("digest").orderBy("chunk_no"))
    )
    boundary = F.array_min(
        F.array_intersect(F.map_keys("own.after"), F.map_keys("next.before"))
    )
    overlap_tokens = F.when(F.isnull("next"), 0).otherwise(
        F.col("own.after")[boundary] + F.col("next.before")[boundary]
    )
    net_counts_df = chunk_pairs_df.select(
        "digest", (F.col("own.tokens") - overlap_tokens).alias("tokens")
    )
    return net_counts_df.groupBy("digest").agg(
        F.sum("tokens").alias("tokens"),
        F.every(~F.isnull("tokens")).alias("is_aligned"),
    )


def _make_chunk_summariser(
    tokenizer: ByteLevelTokenizer, size: int, overlap: int
) -> ChunkFunction:
    """Build a function that counts a chunk's tokens, in total and `before` or `after` each word start in an overlap."""
    encode = tokenizer.load().encode_batch
    safe_bounds = (tokenizer.guard, overlap - tokenizer.guard)

    def find_word_starts(
        encoding: Encoding, overlap_start: int
    ) -> list[tuple[int, int]]:
        def get_offset(token: int) -> int:
            return encoding.token_to_chars(token)[0] - overlap_start

        safe_tokens = range(
            *[
                bisect_left(range(len(encoding)), bound, key=get_offset)
                for bound in safe_bounds
            ]
        )
        token_to_word = encoding.token_to_word
        return [
            (get_offset(token), token)
            for token in safe_tokens
            if token_to_word(token) != token_to_word(token - 1)
        ]

    def summarise_encoding(encoding: Encoding) -> dict:
        token_count = len(encoding)
        tokens_after = [
            (offset, token_count - token)
            for offset, token in find_word_starts(encoding, size - overlap)
        ]
        return {
            "tokens": token_count,
            "before": find_word_starts(encoding, 0),
            "after": tokens_after,
        }

    return lambda chunks: pa.array(
        map(summarise_encoding, encode(chunks.to_pylist(), add_special_tokens=False)),
        _SUMMARY,
    )
