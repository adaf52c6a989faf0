"""Tests that each pipeline stage is applied and clean documents pass through unchanged."""

import struct
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    replace_words,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_by_key, values
from tillhouse.llm import bpe
from tillhouse.llm.queries import ENCODING_VOCABULARY, read_table, get_tokenizer_path
from tillhouse.llm.tasks import BATCH_BYTES, BATCH_BYTES_SETTING
from tillhouse.sources.folders import materialize

LETTERS = "aeiklnst"
PASSAGE = prose("passage", 60, LETTERS)
CLEAN_DOCS = {doc_id: prose(doc_id, 100, LETTERS) for doc_id in range(30)} | {
    30: f"{prose(30, 90, LETTERS)}\n{PASSAGE}"
}
REJECTED_DOCS = {40: None, 41: "12 34 !!"}
DUPLICATE_DOCS = {42: CLEAN_DOCS[1], 43: replace_words(CLEAN_DOCS[2], 99)}
REPEATED_PASSAGE_DOCS = {44: f"{PASSAGE} {prose(44, 90, LETTERS)}", 45: PASSAGE}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx",
            "source": "abc"[doc_id % 3],
            "n_chars": text and len(text),
        }
        for doc_id, text in (
            CLEAN_DOCS | REJECTED_DOCS | DUPLICATE_DOCS | REPEATED_PASSAGE_DOCS
        ).items()
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), rows)


@pytest.fixture(scope="module")
def outputs(spark, corpus):
    """Return the input and each stage's output by name, for documents with conflicting column names."""
    stage_outputs = {
        "input": with_conflicting_columns(
            read_table(spark, corpus, "documents"), "score", "removed_words", "size"
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = materialize(
            stage(spark, list(stage_outputs.values())[-1], corpus)
        )
    return stage_outputs


def test_all_stages_except_last_preserve_schema(outputs):
    assert [
        output.dtypes == outputs["input"].dtypes for output in outputs.values()
    ] == [True] * 5 + [False]


def test_each_cleaning_stage_removes_only_targeted_content(outputs):
    assert (
        collect_by_key(outputs["language_id"], "doc_id", "text")
        == CLEAN_DOCS | DUPLICATE_DOCS | REPEATED_PASSAGE_DOCS
    )
    assert (
        collect_by_key(outputs["near_dedup"], "doc_id", "text")
        == CLEAN_DOCS | REPEATED_PASSAGE_DOCS
    )
    texts = CLEAN_DOCS | {44: prose(44, 90, LETTERS)}
    expected = {doc_id: (text, len(text)) for doc_id, text in texts.items()}
    assert (
        collect_by_key(outputs["substring_dedup"], "doc_id", "text", "n_chars")
        == expected
    )


def test_mix_follows_source_weights(outputs):
    word_counts = Counter()
    for row in outputs["source_mix"].collect():
        word_counts[row.source] += len(row.text.split())
    # Of 4,860 words, source a is capped at 2,300, and b and c split the remainder 1:2.
    assert word_counts == pytest.approx({"a": 2300, "b": 853, "c": 1707}, abs=50)


def test_output_token_ids_decode_to_mixed_texts(spark, corpus, outputs):
    tokens_by_id = {
        rank: token
        for token, rank in bpe.read_vocabulary(
            get_tokenizer_path(ENCODING_VOCABULARY)
        ).ranks.items()
    }
    decoded = Counter()
    for row in corpus_pipeline.run(spark, corpus).collect():
        assert row.is_lossless
        decoded[
            row.doc_id,
            b"".join(
                map(
                    tokens_by_id.get, struct.unpack(f"<{row.n_tokens}I", row.packed_ids)
                )
            ).decode(),
        ] += 1
    assert decoded == Counter(outputs["source_mix"].select("doc_id", "text").collect())


def test_handles_edge_case_texts_nulls_and_duplicate_rows(spark, tmp_path):
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "xx"}
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, [*rows, {}, {"text": EDGE_CASE_TEXTS[5]}])
    )
    assert set(values(result, "is_lossless")) == {True}
    assert max(Counter(values(result, "doc_id")).values()) <= 2


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.filter_languages, corpus_pipeline.encode_tokens]
)
def test_python_worker_stage_triggers_full_gc_and_limits_batch_size(
    spark, corpus, stage
):
    collectors = (
        spark._jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()
    )
    full_gc = next(
        collector
        for collector in collectors
        if collector.getName() in ("PS MarkSweep", "G1 Old Generation")
    )
    session = spark.newSession()
    gc_count_before = full_gc.getCollectionCount()
    stage(session, read_table(session, corpus, "documents"), corpus)
    assert full_gc.getCollectionCount() > gc_count_before
    assert session.conf.get(BATCH_BYTES_SETTING) == str(BATCH_BYTES)
