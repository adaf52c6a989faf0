"""Five-stage pipeline that converts raw documents to training tokens, persisting the output of each stage.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All but the last preserve the schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cli import main
from tillhouse.llm import bpe
from tillhouse.llm.columns import quoted_col, restore_columns, set_aside
from tillhouse.llm.language_id import filter_known_languages, train_language_profiles
from tillhouse.llm.mixing import apply_mix
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.queries import (
    ENCODING_VOCABULARY,
    plan_corpus_mix,
    read_table,
    get_tokenizer_path,
)
from tillhouse.llm.tasks import reduce_arrow_batch_size
from tillhouse.sources.folders import materialize_steps


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus languages, including documents with no letters."""
    reduce_arrow_batch_size(spark)
    return filter_known_languages(docs, train_language_profiles(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    reduce_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, update `n_chars`, and drop documents emptied by the removal."""
    reduce_arrow_batch_size(spark)
    deduped_df = remove_repeated_passages(
        set_aside(
            docs, **{name: quoted_col(name) for name in ("doc_id", "text", "n_chars")}
        )
    )
    n_chars = F.when(F.col("removed_words") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return restore_columns(
        deduped_df.where("removed_words = 0 OR text != ''"),
        docs,
        text=F.col("text"),
        n_chars=n_chars,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to each source's target weight. Repeated documents keep their ID."""
    return apply_mix(docs, plan_corpus_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with BPE `packed_ids`. `is_lossless` flags whether they decode to the original."""
    reduce_arrow_batch_size(spark)
    vocabulary = bpe.read_vocabulary(get_tokenizer_path(ENCODING_VOCABULARY))
    texts_df = docs.select(
        "doc_id",
        "lang",
        "source",
        "text",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha256"),
    )
    decoded_df = bpe.round_trip(texts_df, vocabulary)
    is_lossless = (F.sha2("decoded", 256) == F.col("sha256")).alias("is_lossless")
    return decoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "packed_ids", is_lossless
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    raise SystemExit(main(jobs={"run": run}))
