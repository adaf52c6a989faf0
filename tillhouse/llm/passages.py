"""Deduplicate passages across documents using paragraph-level MinHash LSH.

A paragraph is the text between two line breaks. Paragraphs that share a band key match if the exact Jaccard
similarity of their word shingles meets the threshold. Within each connected component of matches, paragraphs are
kept in the first document and removed from all others.

Paragraph matching misses passages that are embedded in a longer paragraph or span several short ones, because the
enclosing paragraphs aren't similar. An exact-match pass therefore follows, and spans from both passes are removed.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import InvalidOptionError
from tillhouse.llm.arrays import Lists
from tillhouse.llm.banding import (
    BLOCK_WEIGHT,
    SimilarityConfig,
    find_similarity_classes,
    tune_banding,
)
from tillhouse.llm.columns import (
    document_key,
    quoted_col,
    restore_columns,
    set_aside,
    sanitize_text,
)
from tillhouse.llm.minhash import minhash
from tillhouse.llm.sparse import sparse_lookup
from tillhouse.llm.tasks import chunked_arrow_udf, record
from tillhouse.llm.text import Words, hash_lowercase_shingles
from tillhouse.llm.verbatim import find_duplicate_passages
from tillhouse.sources.folders import materialize, materialize_steps

MIN_WORDS = 50
SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
MAX_HASHES = 64

_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_REMOVAL_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "words": pa.int64(), "spans": pa.list_(_SPAN_TYPE)}
)
_SPANS_DDL = "array<struct<start bigint, stop bigint>>"


def remove_repeated_passages(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_words: int = MIN_WORDS,
    **options,
) -> DataFrame:
    """Remove passages of at least `min_words` words that also appear in a document with a smaller id.

    Adds a `removed_words` count and `removed_spans`, given as byte offsets into the original text. No rows are
    dropped. Texts with nothing to remove, including nulls, are unchanged, and fully removed texts become empty.
    Repeats within a single document are kept. Rows with the same id and text count as one document, and rows with
    a null id pass through unchanged. `options` are passed to `find_repeated_paragraphs`.
    """
    if min_words < 1:
        raise InvalidOptionError("min_words must be at least 1.")
    spark = docs.sparkSession
    df = set_aside(docs, doc=document_key(doc_id, text), original=quoted_col(text))
    texts = df.where("doc.id IS NOT NULL").select(
        "doc", sanitize_text("original").alias("text")
    )
    fuzzy_matches = materialize_steps(
        spark, lambda: find_repeated_paragraphs(texts, min_words, **options)
    )
    exact_matches = materialize_steps(
        spark, lambda: find_duplicate_passages(texts, min_words)
    )
    spans = fuzzy_matches.drop("first_doc").unionByName(exact_matches).groupBy("doc")
    spans = materialize(
        spans.agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))
    )

    has_spans = F.isnotnull("spans")
    remove_spans_udf = chunked_arrow_udf(
        _remove_spans_batch, f"text string, words bigint, spans {_SPANS_DDL}"
    )
    input_text = F.when(has_spans, sanitize_text("original")).otherwise("")
    df = sparse_lookup(df, spans, "doc").withColumn(
        "cut", remove_spans_udf(input_text, "spans")
    )
    deduped_text = F.when(has_spans, F.col("cut.text")).otherwise(F.col("original"))
    return restore_columns(
        df,
        docs,
        **{text: deduped_text},
        removed_words=F.col("cut.words"),
        removed_spans=F.col("cut.spans"),
    )


def find_repeated_paragraphs(
    texts: DataFrame,
    min_words: int = MIN_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return paragraphs whose duplicate class first appears in an earlier document, reported as `first_doc`.

    `texts` must have `doc` and `text` columns. Paragraphs are identified by their `start` and `stop` byte offsets,
    and those with fewer than `min_words` words are skipped. LSH bands are tuned so that a pair at the threshold
    collides with probability `recall`, and more similar pairs with higher probability.
    """
    banding = tune_banding(threshold, recall, MAX_HASHES)

    def sketch_paragraphs(chunk: pa.Array) -> pa.Array:
        words = Words.of(chunk)
        lines, stops = words.lines()
        has_min_words = stops - lines.values >= min_words
        first_word_indices = lines.where(has_min_words)
        starts, stops = (
            words.starts[first_word_indices.values],
            words.stops[stops[has_min_words] - 1],
        )
        paragraphs = [
            words.text_bytes.values[start:stop].tobytes()
            for start, stop in zip(starts, stops)
        ]
        shingles = hash_lowercase_shingles(
            pa.array(paragraphs, pa.string()), shingle_words
        )
        paragraph_sketches = record(
            start=starts - first_word_indices.spread(words.text_bytes.offsets[:-1]),
            bytes=stops - starts,
            digest=pa.array(map(xxhash.xxh3_128_digest, paragraphs), pa.binary()),
            bands=banding.keys(minhash(shingles, banding.hashes)),
        )
        return pa.ListArray.from_arrays(first_word_indices.offsets, paragraph_sketches)

    def build_shingle_sets(paragraphs: pa.Array) -> Lists:
        return hash_lowercase_shingles(paragraphs, shingle_words).distinct()

    def fetch_texts(keys_df: DataFrame) -> DataFrame:
        keys_by_doc = keys_df.groupBy("place.doc").agg(
            F.collect_list(F.struct("item", "place")).alias("wanted")
        )
        matched_docs = sparse_lookup(
            texts, materialize(keys_by_doc), "doc", how="inner"
        )
        matched_docs = matched_docs.select(
            F.col("text").cast("binary").alias("whole"), "wanted"
        )
        paragraph = F.substring(
            "whole", F.col("place.start") + 1, F.col("place.bytes")
        ).cast("string")
        return (
            matched_docs.select("whole", F.inline("wanted"))
            .select("item", paragraph.alias("text"))
            .distinct()
        )

    fields = "start bigint, bytes bigint, digest binary, bands array<bigint>"
    sketches = texts.select(
        "doc",
        chunked_arrow_udf(sketch_paragraphs, f"array<struct<{fields}>>")("text").alias(
            "sketches"
        ),
    )
    sketches = materialize(sketches.select("doc", F.inline("sketches")))
    sketches = sketches.withColumn("place", F.struct("doc", "start", "bytes"))
    classes = materialize(
        find_similarity_classes(
            sketches,
            fetch_texts,
            SimilarityConfig(build_shingle_sets, threshold),
            block_weight,
        )
    )
    duplicates = sparse_lookup(
        sketches, classes, "digest", spread_by="place", how="inner"
    ).where("doc != keeper.doc")
    return duplicates.selectExpr(
        "doc", "start", "start + bytes AS stop", "keeper.doc AS first_doc"
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    return pa.array(
        map(_remove_spans, texts.cast(pa.binary()).to_pylist(), spans.to_pylist()),
        _REMOVAL_RESULT_TYPE,
    )


def _remove_spans(text: bytes, spans: list[dict] | None) -> dict:
    """Remove sorted, word-aligned spans, keeping the whitespace from whichever side has more line breaks."""
    merged = []
    for span in spans or ():
        if merged and not text[merged[-1]["stop"] : span["start"]].strip():
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(span)
    boundaries = [
        0,
        *[offset for span in merged for offset in (span["start"], span["stop"])],
        len(text),
    ]
    parts = []
    for segment in (
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    ):
        if content := segment.strip():
            leading_ws, _, trailing_ws = segment.partition(content)
            parts += [
                (
                    max(parts.pop(), leading_ws, key=lambda ws: ws.count(b"\n"))
                    if parts
                    else b""
                ),
                content,
                trailing_ws,
            ]
    removed_word_count = sum(
        len(text[span["start"] : span["stop"]].split()) for span in merged
    )
    return {"text": b"".join(parts[:-1]), "words": removed_word_count, "spans": merged}
