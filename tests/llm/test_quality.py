"""Tests for training and scoring the additive quality model on full-text features."""

import numpy as np
import pyarrow as pa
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
from tillhouse.llm.additive import fit_additive_model
from tillhouse.llm.quality import (
    FEATURES,
    score_quality,
    extract_text_features,
    train_quality_model,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def junk(seed, length):
    """Generate deliberately low-quality text by inserting symbols between words."""
    return prose(seed, length).replace(" ", "### ")


@pytest.fixture(scope="module")
def training(spark):
    texts = [(prose if seed % 2 else junk)(seed, 20 + seed) for seed in range(200)]
    return create_documents_df(spark, texts), create_df(
        spark, [(seed, seed % 2) for seed in range(200)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return train_quality_model(*training)


def test_extracts_expected_features_from_short_text():
    features = dict(
        zip(
            FEATURES,
            extract_text_features(pa.array(["", "Go on go.\n\n42 #\nGo on go."]))[1],
        )
    )
    assert features == pytest.approx(
        {
            "lower_case_share": 10 / 25,
            "upper_case_share": 2 / 25,
            "digit_share": 2 / 25,
            "space_share": 8 / 25,
            "punctuation_share": 2 / 25,
            "symbol_share": 1 / 25,
            "words": 8,
            "mean_word_bytes": 17 / 8,
            "short_word_share": 1,
            "long_word_share": 0,
            "sentence_end_share": 2 / 8,
            "mean_line_words": 8 / 3,
            "finished_line_share": 2 / 3,
            "repeated_line_share": 1 / 3,
            "top_word_share": 2 / 8,
            "repeated_word_share": 3 / 8,
            "repeated_2gram_share": 2 / 7,
            "repeated_5gram_share": 0,
        }
    )


def test_model_learns_nonlinear_effect_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (20_000, 2))
    true_probs = 1 / (1 + np.exp(-2 * np.cos(4 * features[:, 0])))
    fitted = fit_additive_model(
        features, rng.random(len(true_probs)) < true_probs, rounds=80, pairs=0
    )
    assert np.abs(fitted.probability(features) - true_probs).mean() < 0.03


def test_learning_xor_requires_correct_interaction_term():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 4))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)
    main_effects_model, interaction_model = (
        fit_additive_model(features[:4000], labels[:4000], rounds=30, pairs=pairs)
        for pairs in (0, 1)
    )
    assert list(interaction_model.tables)[-1] == (1, 3)
    accuracy = [
        np.mean((fitted.probability(features[4000:]) > 0.5) == labels[4000:])
        for fitted in (main_effects_model, interaction_model)
    ]
    assert accuracy[0] < 0.6 and accuracy[1] > 0.95


def test_unseen_texts_are_scored_without_truncation(spark, model):
    texts = [
        prose("new", 100),
        junk("new", 100),
        prose("new", 2000) + " " + junk("new", 200_000),
    ]
    clean_score, junk_score, clean_prefix_score = collect_in_id_order(
        score_quality(create_documents_df(spark, texts), model), "score"
    )
    assert clean_score > 0.9 and max(junk_score, clean_prefix_score) < 0.1


def test_edge_case_texts_get_valid_probabilities_and_null_is_treated_as_empty(
    spark, model
):
    scores = collect_in_id_order(
        score_quality(create_documents_df(spark, EDGE_CASE_TEXTS), model), "score"
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1]


def test_training_sample_is_bounded_and_independent_of_partitioning(training):
    docs, labels = training
    model_a, model_b = (
        train_quality_model(
            docs.repartition(n), labels.repartition(n), max_training_rows=9
        )
        for n in (1, 5)
    )
    assert max(map(len, model_a.edges)) == 8
    assert all(
        np.array_equal(table, model_b.tables[term])
        for term, table in model_a.tables.items()
    )


@pytest.mark.parametrize("labels", [[], [(None, 1), (0, None), (0, 7), (99, 1)]])
def test_scores_default_to_one_half_without_valid_labels(spark, labels):
    docs = create_documents_df(spark, ["some text", None])
    fitted = train_quality_model(docs, create_df(spark, labels, LABEL_SCHEMA))
    assert values(score_quality(docs, fitted), "score") == [0.5, 0.5]
    assert score_quality(docs.limit(0), fitted).isEmpty()


def test_handles_duplicate_rows_single_class_labels_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        create_df(spark, [(1, "a b"), (1, "a b"), (None, None)]),
        "score",
        "label",
        "quality",
    )
    labels = with_conflicting_columns(
        create_df(spark, [(1, 1), (1, 1)], LABEL_SCHEMA), "text"
    )
    result = score_quality(docs, train_quality_model(docs, labels))
    assert_conflicting_columns_preserved(result)
    assert [score > 0.5 for score in values(result, "score")] == [True] * 3
