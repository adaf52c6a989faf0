"""Tests that the HMM forward-backward algorithm matches brute-force enumeration and scores are log probabilities."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_in_id_order,
    create_df,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows
from tillhouse.llm.arrays import Lists
from tillhouse.llm.language_model import END, RARE, score_texts, train_language_model
from tillhouse.llm.markov import HiddenMarkovModel

SEQUENCES = [[2, 0, 1], [1], [0, 0, 3, 2, 1], [3, 1]]


def as_lists(sequences):
    return Lists.from_arrow(pa.array(sequences, pa.list_(pa.uint16())))


def random_model(num_states=3, num_symbols=4):
    rng = np.random.default_rng(0)
    return HiddenMarkovModel.from_counts(
        *map(
            rng.random,
            [num_states, (num_states, num_states), (num_symbols, num_states)],
        )
    )


def enumerate_state_paths(model, sequence):
    """Yield each hidden state path and the joint probability of that path and the sequence."""
    for path in product(range(len(model.start)), repeat=len(sequence)):
        transition_prob = math.prod(
            model.transition[state_pair] for state_pair in pairwise(path)
        )
        yield path, model.start[path[0]] * transition_prob * model.emission[
            sequence, path
        ].prod()


def reference_tokenize(text):
    return [*(word.encode().lower().decode() for word in words_of(text)), None]


def dialect(seed, length=60):
    """Generate text from one of two vocabularies, chosen by seed parity. Every 20th word is unique."""
    rng = random.Random(seed)
    return " ".join(
        f"{'ab'[seed % 2]}{rng.randrange(12) if i % 20 else f'x{seed}y{i}'}"
        for i in range(length)
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_documents_df(spark, map(dialect, range(120))),
        states=2,
        segment_tokens=25,
    )


def test_forward_algorithm_matches_brute_force():
    hmm = random_model()
    expected = [
        math.log10(sum(prob for _, prob in enumerate_state_paths(hmm, sequence)))
        for sequence in SEQUENCES
    ]
    assert hmm.log10_likelihoods(as_lists(SEQUENCES)) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_match_brute_force():
    hmm = random_model()
    start, transition, emission = counts = (
        np.zeros(3),
        np.zeros((3, 3)),
        np.zeros((4, 3)),
    )
    for sequence in SEQUENCES:
        likelihood = sum(prob for _, prob in enumerate_state_paths(hmm, sequence))
        for path, prob in enumerate_state_paths(hmm, sequence):
            start[path[0]] += prob / likelihood
            np.add.at(transition, (list(path[:-1]), list(path[1:])), prob / likelihood)
            np.add.at(emission, (sequence, list(path)), prob / likelihood)
    assert hmm.expected_counts(as_lists(SEQUENCES)) == pytest.approx(
        np.concatenate(counts, axis=None)
    )


def test_hidden_states_learn_word_cooccurrence(spark, model):
    pure_text = dialect(1000)
    mixed_text = " ".join(
        word if i % 2 else "b" + word[1:] for i, word in enumerate(pure_text.split())
    )
    pure_row, mixed_row = sorted(
        score_texts(
            create_documents_df(spark, [pure_text, mixed_text]), model
        ).collect()
    )
    # Identifying the vocabulary halves the number of candidates for each word.
    assert pure_row.score - pure_row.base_score > 0.8 * math.log10(2) * 57
    assert mixed_row.score < mixed_row.base_score
    assert pure_row.perplexity == pytest.approx(10 ** (-pure_row.score / 61))


def test_single_word_probabilities_sum_to_probability_of_length_one(spark, model):
    words = [row.word for row in model.word_counts.collect()] + ["never-seen"]
    total_prob = sum(
        10**score
        for score in collect_in_id_order(
            score_texts(create_documents_df(spark, words), model), "score"
        )
    )
    end_probs = model.markov.emission[END]
    assert model.tokens.counts[RARE] > 0
    assert total_prob == pytest.approx(
        (model.markov.start * (1 - end_probs)) @ model.markov.transition @ end_probs
    )


def test_scores_long_text_without_truncation_or_underflow(spark, model):
    scores = collect_in_id_order(
        score_texts(
            create_documents_df(spark, ["a1 " * n for n in (1000, 2000, 100_000)]),
            model,
        ),
        "score",
    )
    assert scores[2] - scores[0] == pytest.approx(99 * (scores[1] - scores[0]))


@pytest.mark.parametrize(
    ("session", "frequent_words"), [("spark", 1000), ("strained", 3)]
)
def test_counts_and_base_scores_cover_the_whole_vocabulary(
    request, session, frequent_words
):
    spark = request.getfixturevalue(session)
    training_texts = [*EDGE_CASE_TEXTS, *map(dialect, range(20)), "É é A a", "É é A a"]
    eval_texts = [*training_texts, dialect(77), "unseen A1 " * 50]
    trained_model = train_language_model(
        create_documents_df(spark, training_texts),
        states=2,
        frequent_words=frequent_words,
        iterations=1,
    )
    counts = Counter(
        token for text in training_texts for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts),
        )
        for doc_id, token_counts in enumerate(
            [counts[token] for token in reference_tokenize(text)] for text in eval_texts
        )
    ]
    result_df = score_texts(
        create_documents_df(spark, eval_texts), trained_model
    ).select("doc_id", "n_tokens", "n_known", "base_score")
    assert trained_model.train_tokens == counts.total()
    assert_same_rows(result_df.collect(), expected)


def test_partitioning_does_not_change_the_model(spark, model):
    single_partition_model = train_language_model(
        create_documents_df(spark, map(dialect, range(120)), partitions=1),
        states=2,
        segment_tokens=25,
    )
    assert single_partition_model.markov.emission == pytest.approx(
        model.markov.emission, rel=1e-3
    )


def test_all_tokens_are_unknown_without_training_data(spark):
    empty_model = train_language_model(create_documents_df(spark, []), iterations=1)
    (row,) = score_texts(
        create_documents_df(spark, ["two words"]), empty_model
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score <= 0
    assert score_texts(create_documents_df(spark, []), empty_model).isEmpty()


def test_scores_rows_independently_of_ids_and_conflicting_columns(spark, model):
    docs = with_conflicting_columns(
        create_df(spark, [(1, "a1 new"), (1, "a1 new"), (None, "a1 new")]),
        "score",
        "word",
    )
    rows = score_texts(docs, model).collect()
    assert Counter(row.doc_id for row in rows) == {1: 2, None: 1}
    assert len({row[1:] for row in rows}) == 1
