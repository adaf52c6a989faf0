"""Queries that run each operator on a corpus directory of `documents`, `labels` and `embeddings` Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import InvalidOptionError
from tillhouse.llm import bpe
from tillhouse.llm.fingerprints import add_fingerprints, build_lexicon
from tillhouse.llm.language_id import identify_language, train_language_profiles
from tillhouse.llm.language_model import score_texts, train_language_model
from tillhouse.llm.mixing import cyclic_weights, plan_mix
from tillhouse.llm.near_duplicates import find_near_duplicates
from tillhouse.llm.neighbours import find_nearest_neighbours
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.quality import score_quality, train_quality_model
from tillhouse.llm.token_counts import count_tokens, read_tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2

NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), scored AS (
    SELECT query.vec_id AS query_id, candidate.vec_id, list_distance(query.vector, candidate.vector) AS score
    FROM usable query JOIN usable candidate ON query.vec_id != candidate.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

# Water-filling: sources hit their caps in cap/weight order, so words per unit weight is the maximum over all prefixes.
SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, 2 * source_size AS cap,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized
    GROUP BY source
), levels AS (
    SELECT (1.5 * sum(source_size) OVER () - coalesce(sum(cap) OVER capped, 0))
        / (sum(weight) OVER () - coalesce(sum(weight) OVER capped, 0)) AS per_weight
    FROM sources
    WINDOW capped AS (ORDER BY cap / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, size, source_size, least(cap, weight * (SELECT max(per_weight) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out(num_buckets: int) -> Column:
    """Flag about one in `num_buckets` documents as held out from training, deterministically by id hash."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_buckets == 0, F.lit(False)
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    folder = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise InvalidOptionError(
            f"Give tokenizer_dir or set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    return Path(folder, name)


def plan_corpus_mix(docs: DataFrame) -> DataFrame:
    """Plan a training mix 1.5 times the size of the corpus, using each document at most twice."""
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_REPEATS)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Return the `k` nearest neighbours of each embedding whose id is a multiple of `query_every`."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df.where(F.col("vec_id") % query_every == 0), embeddings_df, k
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint using a lexicon built from the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return add_fingerprints(docs, build_lexicon(docs)).select("doc_id", "fingerprint")


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's probability of being high quality, using a model fitted on the 80% training split."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out(5))
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out(5).alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    plan_df = plan_corpus_mix(read_table(spark, data_dir, "documents"))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model fitted on the 90% training split and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~is_held_out(10)))
    held_out = is_held_out(10).alias("held_out")
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    scores_df = score_texts(docs, model)
    return scores_df.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of `limit` tokens."""
    tokenizer = read_tokenizer(get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    with_bytes_df = docs.withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    )
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return count_tokens(with_bytes_df, tokenizer).select(
        "doc_id", "n_bytes", "n_tokens", over_limit
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted on the `lang` labels of the 80% training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_language(
        docs, train_language_profiles(docs.where(~is_held_out(5)))
    )
    return predictions_df.select(
        "doc_id", is_held_out(5).alias("held_out"), "lang_pred", "score"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document, and return the cleaned text with removal details."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select("doc_id", "text", "removed_words", "removed_spans")


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and bytes for verifying a training set."""
    vocabulary = bpe.read_vocabulary(
        get_tokenizer_path(ENCODING_VOCABULARY, tokenizer_dir)
    )
    digests = [
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return bpe.round_trip(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id", "n_tokens", *digests
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag all but the earliest member as duplicates."""
    clustered_df = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clustered_df.select("doc_id", "class_id", "class_size", "is_duplicate")


QUERIES = (
    nearest_embeddings,
    document_fingerprints,
    quality_scores,
    source_mix,
    language_model_scores,
    document_token_counts,
    document_languages,
    deduplicated_passages,
    token_round_trip,
    near_duplicate_documents,
)
