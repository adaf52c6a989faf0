"""Tests for I-Match fingerprints and their sensitivity to text changes."""

import math
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    collect_in_id_order,
    prose,
    replace_words,
    create_df,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_proportion_close, get_physical_plan, values
from tillhouse.llm.fingerprints import (
    SUBSET_DECAY,
    SUBSETS,
    add_fingerprints,
    build_lexicon,
    fingerprint_similarity,
)

UNBOUNDED_IDF_BAND = (0, math.inf)


def compute_fingerprints(spark, texts, idf_band=UNBOUNDED_IDF_BAND, **options):
    docs = create_documents_df(spark, texts)
    return collect_in_id_order(
        add_fingerprints(docs, build_lexicon(docs, idf_band=idf_band), **options),
        "fingerprint",
    )


def similarity_to_first(spark, fingerprints):
    pairs_df = create_df(
        spark,
        [(fingerprints[0], fingerprint) for fingerprint in fingerprints],
        "one string, other string",
    )
    return values(pairs_df, fingerprint_similarity("one", "other"))


def test_lexicon_matches_terms_in_idf_band(spark):
    texts = list(read_sample_texts().values())
    doc_frequencies = Counter(
        term
        for text in texts
        for term in set(regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()))
    )
    expected_terms = [
        (term,) for term, count in doc_frequencies.items() if 4 <= count <= 20
    ]
    lexicon = build_lexicon(
        create_documents_df(spark, texts),
        idf_band=(math.log(len(texts) / 20), math.log(len(texts) / 4)),
    )
    assert lexicon.size == len(expected_terms) > 0
    assert set(values(lexicon.terms, "term")) == set(
        values(create_df(spark, expected_terms, "term string"), F.xxhash64("term"))
    )


def test_fingerprint_depends_only_on_distinct_terms_in_idf_band(spark):
    texts = [
        "the red fox, once",
        "Fox; THE red red twice!",
        "the red hen",
        "the hen",
        "the end",
        "the start",
    ]
    fingerprints = compute_fingerprints(
        spark, texts, idf_band=(math.log(2), math.log(3))
    )
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints)) == 5


def test_similarity_decreases_with_more_edits(spark):
    text = prose(1, 300)
    variants = [
        text,
        text.upper(),
        replace_words(text, 7),
        replace_words(text, *range(200, 300)),
        prose(2, 300, "éèàù"),
    ]
    identical, uppercased, near_duplicate, partial_match, unrelated = (
        similarity_to_first(spark, compute_fingerprints(spark, variants))
    )
    assert (
        1 == identical == uppercased > near_duplicate > partial_match > unrelated == 0
    )


def test_each_subset_samples_expected_fraction_of_lexicon(spark):
    fingerprints = [
        fingerprint.split(":")
        for fingerprint in compute_fingerprints(
            spark, [f"term{i}" for i in range(2000)]
        )
    ]
    assert {len(signatures) for signatures in fingerprints} == {SUBSETS}
    for i, subset_signatures in enumerate(zip(*fingerprints)):
        assert_proportion_close(
            sum(map(bool, subset_signatures)), len(fingerprints), SUBSET_DECAY**i
        )


def test_last_word_of_long_text_affects_fingerprint(spark):
    text = prose(1, 1000) + " " + "filler " * 300_000
    assert len(set(compute_fingerprints(spark, [text + "this", text + "that"]))) == 2


def test_edge_case_texts_match_only_their_duplicates(spark):
    fingerprints = compute_fingerprints(
        spark,
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS],
        idf_band=(math.log(5), math.log(10)),
    )
    assert fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
    assert similarity_to_first(spark, fingerprints[: len(EDGE_CASE_TEXTS)]) == [
        1,
        1,
    ] + [0] * (len(EDGE_CASE_TEXTS) - 2)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_join_fallback_for_large_lexicon_gives_same_fingerprints(
    request, spark, session
):
    texts = [*EDGE_CASE_TEXTS, *[prose(seed % 9, 40, "abc") for seed in range(30)]]
    join_fingerprints = compute_fingerprints(
        request.getfixturevalue(session), texts, (0.5, 3), max_shared_terms=0
    )
    assert join_fingerprints == compute_fingerprints(spark, texts, (0.5, 3))


def test_plan_has_no_shuffle_python_udf_or_per_row_lexicon(spark):
    docs = spark.range(9).selectExpr("string(id) AS text")
    plan = get_physical_plan(
        add_fingerprints(docs, build_lexicon(docs, idf_band=UNBOUNDED_IDF_BAND))
    )
    assert not regex.search("Exchange|Python|Arrow|AS table", plan)


def test_handles_empty_input_and_conflicting_columns(spark):
    assert compute_fingerprints(spark, []) == []
    docs = with_conflicting_columns(
        create_df(spark, [(None, "a b"), (None, "a b")]), "fingerprint"
    )
    for limit in (0, 10):
        result_df = add_fingerprints(
            docs,
            build_lexicon(docs, idf_band=UNBOUNDED_IDF_BAND),
            max_shared_terms=limit,
        )
        assert_conflicting_columns_preserved(result_df)
        assert (
            values(result_df, "fingerprint") == compute_fingerprints(spark, ["a b"]) * 2
        )
