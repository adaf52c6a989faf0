"""Group near-duplicate documents into classes using BagMinHash on multisets of word shingles.

Two texts are near duplicates if the weighted Jaccard similarity of their lowercased shingles meets the threshold.
Shingle frequency matters, so a page that repeats a passage fifty times does not match one that contains it once.
Each duplicate class is a connected component of the similarity graph.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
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
from tillhouse.llm.minhash import bag_minhash, bags_as_sets
from tillhouse.llm.sparse import sparse_lookup
from tillhouse.llm.tasks import chunked_arrow_udf
from tillhouse.llm.text import hash_lowercase_shingles
from tillhouse.sources.folders import materialize_steps

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
MAX_HASHES = 128


def find_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Add `class_id` (the minimum id in the row's duplicate class), `class_size` (in rows) and `is_duplicate`.

    No rows are dropped. All but the first document in each class are flagged as duplicates. Null and blank texts
    form one class. Texts shorter than a shingle only match texts with the same words. Rows with the same id and
    text count as one document. Rows with a null id are excluded from matching and get a null class id.
    `options` are passed to `near_duplicate_classes`.
    """
    classified_df = _assign_duplicate_classes(docs, doc_id, text, options)
    return restore_columns(
        classified_df,
        docs,
        class_id=F.col("keeper.id"),
        class_size=F.coalesce("class_size", F.lit(1)),
        is_duplicate=F.col("keeper") != F.col("place"),
    )


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Keep the first document of each `find_near_duplicates` class, choosing an arbitrary row if it has several."""
    deduped_df = _assign_duplicate_classes(docs, doc_id, text, options).where(
        "keeper = place"
    )
    if (
        not docs.select(quoted_col(doc_id).alias("id"))
        .groupBy("id")
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        deduped_df = deduped_df.where("class_size IS NULL").union(
            deduped_df.where("class_size > 1").dropDuplicates(["place"])
        )
    return restore_columns(deduped_df, docs)


def near_duplicate_classes(
    texts: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return the canonical document key (`keeper`) and `class_size` for each `digest` that has duplicates.

    `texts` must have `place`, `digest` and `text` columns. LSH bands are tuned so that a pair at the threshold
    collides with probability `recall`, and more similar pairs with higher probability. Every match is verified
    against the texts, so classes never rely on estimated similarity.
    """
    if shingle_words < 1:
        raise InvalidOptionError("shingle_words must be at least 1.")
    banding = tune_banding(threshold, recall, MAX_HASHES)

    def compute_band_keys(chunk: pa.Array) -> pa.Array:
        return banding.keys(
            bag_minhash(
                *hash_lowercase_shingles(chunk, shingle_words).counted(), banding.hashes
            )
        )

    def build_shingle_sets(chunk: pa.Array) -> Lists:
        return bags_as_sets(*hash_lowercase_shingles(chunk, shingle_words).counted())

    def fetch_texts(keys_df: DataFrame) -> DataFrame:
        return sparse_lookup(
            texts.select("place", "text"), keys_df, "place", how="inner"
        ).distinct()

    bands = chunked_arrow_udf(compute_band_keys, "array<bigint>")("text")
    sketches = texts.select(
        "place", "digest", F.octet_length("text").alias("bytes"), bands.alias("bands")
    )
    return find_similarity_classes(
        sketches,
        fetch_texts,
        SimilarityConfig(build_shingle_sets, threshold),
        block_weight,
    )


def _digest(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def _assign_duplicate_classes(
    docs: DataFrame, doc_id: str, text: str, options: dict
) -> DataFrame:
    """Return `set_aside` rows with their key (`place`), canonical key (`keeper`) and `class_size` (null for singletons)."""
    df = set_aside(
        docs,
        place=document_key(doc_id, text),
        text=sanitize_text(text),
        digest=_digest(sanitize_text(text)),
    )
    texts = df.where("place.id IS NOT NULL").select("place", "digest", "text")
    classes = materialize_steps(
        docs.sparkSession, lambda: near_duplicate_classes(texts, **options)
    )
    df = df.withColumn("digest", F.when(F.isnotnull("place.id"), F.col("digest")))
    return sparse_lookup(df, classes, "digest", "place").withColumn(
        "keeper", F.coalesce("keeper", "place")
    )
