"""Find passages that exactly duplicate text in an earlier document, regardless of paragraph boundaries.

A window is `min_words` consecutive words, and a duplicate passage is a run of windows that also occur in an earlier
document. Shuffling every window would move several times the corpus size, so each window gets an anchor (minimizer):
the minimum hash of its shorter shingles. Identical windows have the same anchor and adjacent ones usually do, so only
a few anchors per hundred words are counted, and only windows whose anchor occurs in several documents are compared.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import Lists, hash_integers, span_hashes
from tillhouse.llm.sparse import sparse_lookup
from tillhouse.llm.tasks import chunked_arrow_udf, record
from tillhouse.llm.text import Words
from tillhouse.sources.folders import materialize, materialize_steps


@dataclass(frozen=True)
class _Windows:
    """Sliding word windows over a batch of texts, each identified by the index of its first word."""

    words: Words
    word_hashes: np.ndarray
    firsts: Lists
    length: int

    @classmethod
    def of(cls, texts: pa.Array, length: int) -> "_Windows":
        words = Words.of(texts)
        hashes = words.hashes()
        window_starts = Lists.ranges(
            hashes.offsets[:-1], np.maximum(hashes.sizes - length + 1, 0)
        )
        return cls(words, hashes.values, window_starts, length)

    def hashes(self) -> Lists:
        return self.firsts.holding(
            span_hashes(
                self.word_hashes, self.firsts.values, self.firsts.values + self.length
            )
        )

    def anchors(self) -> Lists:
        shingle_length = -(-self.length // 3)
        starts = np.arange(len(self.word_hashes) - shingle_length + 1)
        min_hashes = span_hashes(self.word_hashes, starts, starts + shingle_length)
        num_covered = 1
        while step := min(num_covered, self.length - shingle_length + 1 - num_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            num_covered = num_covered + step
        return self.firsts.holding(min_hashes[self.firsts.values])

    def where(self, mask: np.ndarray) -> "_Windows":
        return _Windows(
            self.words, self.word_hashes, self.firsts.where(mask), self.length
        )

    def anchored_at(self, anchors: pa.ListArray) -> "_Windows":
        return self.where(_isin_per_row(self.anchors(), anchors))

    def spans(self) -> pa.ListArray:
        """Merge each text's consecutive windows into byte ranges from `start` to `stop`."""
        window_starts = self.firsts
        is_boundary = np.ones(len(window_starts.values) + 1, bool)
        is_boundary[1:-1] = np.diff(window_starts.values) > 1
        is_boundary[window_starts.offsets] = True
        first_windows = window_starts.where(is_boundary[:-1])
        last_windows = window_starts.where(is_boundary[1:])
        text_offsets = first_windows.spread(self.words.text_bytes.offsets[:-1])
        start = self.words.starts[first_windows.values]
        stop = self.words.stops[last_windows.values + self.length - 1]
        return pa.ListArray.from_arrays(
            first_windows.offsets,
            record(start=start - text_offsets, stop=stop - text_offsets),
        )


def find_duplicate_passages(texts_df: DataFrame, min_words: int) -> DataFrame:
    """Given `doc` and `text` columns, return the `start` and `stop` bytes of passages found in an earlier `doc`."""

    def hash_candidate_windows(chunk: pa.Array, anchors: pa.Array) -> pa.Array:
        return (
            _Windows.of(chunk, min_words)
            .anchored_at(anchors)
            .hashes()
            .distinct()
            .to_arrow()
        )

    def find_duplicate_spans(
        chunk: pa.Array, anchors: pa.Array, first_seen_hashes: pa.Array
    ) -> pa.Array:
        candidates = _Windows.of(chunk, min_words).anchored_at(anchors)
        return candidates.where(
            ~_isin_per_row(candidates.hashes(), first_seen_hashes)
        ).spans()

    shared_anchors_df = materialize_steps(
        texts_df.sparkSession, lambda: _find_shared_anchors(texts_df, min_words)
    )
    candidates_df = materialize(
        sparse_lookup(texts_df, shared_anchors_df, "doc", how="inner")
    )
    windows_df = candidates_df.select(
        "doc",
        chunked_arrow_udf(hash_candidate_windows, "array<bigint>")(
            "text", "anchors"
        ).alias("windows"),
    )
    # Join back only first occurrences, so a passage in a billion documents yields one row instead of a hot key.
    first_seen_df = (
        windows_df.select("doc", F.explode("windows").alias("hash"))
        .groupBy("hash")
        .agg(F.min("doc").alias("doc"))
    )
    first_seen_by_doc_df = first_seen_df.groupBy("doc").agg(
        F.collect_list("hash").alias("owned")
    )
    spans = chunked_arrow_udf(
        find_duplicate_spans, "array<struct<start bigint, stop bigint>>"
    )("text", "anchors", "owned")
    return (
        candidates_df.join(first_seen_by_doc_df, "doc", "left")
        .select("doc", spans.alias("spans"))
        .select("doc", F.inline("spans"))
    )


def _find_shared_anchors(texts_df: DataFrame, min_words: int) -> DataFrame:
    """Return each `doc` that shares anchors with another document, along with those `anchors`."""
    anchors_udf = chunked_arrow_udf(
        lambda chunk: _Windows.of(chunk, min_words).anchors().distinct().to_arrow(),
        "array<bigint>",
    )
    doc_anchors_df = materialize(
        texts_df.select("doc", anchors_udf("text").alias("anchors"))
    )
    anchors_df = doc_anchors_df.select("doc", F.explode("anchors").alias("anchor"))
    shared_df = materialize(
        anchors_df.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    matched_df = sparse_lookup(
        anchors_df, shared_df, "anchor", spread_by="doc", how="inner"
    )
    return matched_df.groupBy("doc").agg(F.collect_set("anchor").alias("anchors"))


def _isin_per_row(hashes: Lists, lookup_hashes: pa.ListArray) -> np.ndarray:
    """Return a mask of whether each hash appears in the same row of `lookup_hashes`."""
    keys, lookup_keys = (
        hash_integers(lists.values, lists.rows())
        for lists in (hashes, Lists.from_arrow(lookup_hashes))
    )
    return pc.is_in(pa.array(keys), pa.array(lookup_keys)).to_numpy(
        zero_copy_only=False
    )
