"""Tests that language profiles approximate trigram count vectors and identify languages correctly."""

import math
from collections import Counter

import numpy as np
import pytest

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
from tillhouse.llm.language_id import (
    identify_language,
    filter_known_languages,
    train_language_profiles,
)

LABELLED_SCHEMA = "lang string, text string"
ALPHABETS = {"north": "aeiklnst", "south": "aeiklmor", "east": "абвгдеик"}


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (lang, prose(seed, 80, letters))
        for lang, letters in ALPHABETS.items()
        for seed in range(20)
    ]
    return create_df(
        spark,
        [*rows, (None, prose(0, 500, "xyz")), ("mute", "12 34"), ("mute", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def profiles(training):
    return train_language_profiles(training)


def trigram_weights(text):
    padded_words = [
        f" {word} "
        for word in "".join(
            char if char.isalpha() else " " for char in text.lower()
        ).split()
    ]
    counts = Counter(
        word[i : i + 3] for word in padded_words for i in range(len(word) - 2)
    )
    return Counter(
        {trigram: math.ceil(math.sqrt(count)) for trigram, count in counts.items()}
    )


def test_score_is_cosine_similarity_of_trigram_weights(spark):
    training_text, *texts = [
        "The cat, the mat; the hat!",
        "THE CAT the mat the hat",
        "that cat sat",
        "tac eht",
        "zzz",
    ]
    trained_profiles = train_language_profiles(
        create_df(spark, [("en", training_text)], LABELLED_SCHEMA), dimensions=1 << 15
    )
    profile = trigram_weights(training_text)
    expected_scores = [
        sum(profile[trigram] * weights[trigram] for trigram in weights)
        / math.hypot(*profile.values())
        / math.hypot(*weights.values())
        for weights in map(trigram_weights, texts)
    ]
    assert collect_in_id_order(
        identify_language(create_documents_df(spark, texts), trained_profiles), "score"
    ) == pytest.approx(expected_scores, abs=0.025)


def test_identifies_language_of_unseen_texts(spark, profiles):
    rows = [
        (lang, prose(seed, 15, letters))
        for lang, letters in ALPHABETS.items()
        for seed in range(100, 130)
    ]
    predictions_df = identify_language(
        create_df(spark, rows, LABELLED_SCHEMA), profiles
    )
    assert profiles.languages == sorted(ALPHABETS)
    assert values(predictions_df, "lang_pred") == values(predictions_df, "lang")


def test_classifies_long_text_without_truncation(spark, profiles):
    text = (
        prose(1, 2000, ALPHABETS["north"]) + " " + prose(2, 200_000, ALPHABETS["east"])
    )
    assert values(
        identify_language(create_documents_df(spark, [text]), profiles), "lang_pred"
    ) == ["east"]


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    for row in identify_language(
        create_documents_df(spark, EDGE_CASE_TEXTS), profiles
    ).collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_filter_drops_texts_in_unknown_languages(spark, profiles):
    texts = [
        prose(1, 40, ALPHABETS["south"]),
        prose(1, 400, "αβγδεζηθ"),
        "12 34",
        None,
        prose(1, 40, ALPHABETS["east"]),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, texts), "score")
    filtered_df = filter_known_languages(docs, profiles)
    assert filtered_df.columns == docs.columns and sorted(
        values(filtered_df, "doc_id")
    ) == [0, 4]


def test_partitioning_does_not_change_the_prototypes(training, profiles):
    assert np.array_equal(
        train_language_profiles(training.repartition(7)).prototypes, profiles.prototypes
    )


def test_breaks_ties_by_language_name(spark):
    docs = with_conflicting_columns(
        create_df(spark, [("b", "same"), ("a", "same")] * 2, LABELLED_SCHEMA),
        "score",
        "language",
    )
    predictions_df = identify_language(docs, train_language_profiles(docs))
    assert values(predictions_df, "lang_pred") == ["a"] * 4
    assert_conflicting_columns_preserved(predictions_df)


def test_language_is_undetermined_without_training_data(spark):
    empty_df = create_df(spark, [], LABELLED_SCHEMA)
    empty_profiles = train_language_profiles(empty_df)
    assert identify_language(
        create_documents_df(spark, ["text"]), empty_profiles
    ).collect() == [(0, "text", "und", 0)]
    assert identify_language(empty_df, empty_profiles).isEmpty()
    assert (
        filter_known_languages(
            create_documents_df(spark, ["text"]), empty_profiles
        ).count()
        == 1
    )
