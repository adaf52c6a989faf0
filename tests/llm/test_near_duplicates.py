"""Tests that near-duplicate classes match a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    collect_in_id_order,
    brute_force_components,
    prose,
    replace_words,
    create_df,
    read_sample_texts,
    shingle_bag,
    weighted_jaccard,
    with_conflicting_columns,
)
from tests.support import collect_by_key, values
from tillhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def compute_class_ids(spark, texts):
    return collect_in_id_order(
        find_near_duplicates(create_documents_df(spark, texts)), "class_id"
    )


def assert_matches_brute_force(spark, texts, **options):
    class_ids = brute_force_components(
        dict(enumerate(map(shingle_bag, texts))),
        lambda *bags: weighted_jaccard(*bags) >= 0.8,
    )
    class_sizes = Counter(class_ids.values())
    result = find_near_duplicates(create_documents_df(spark, texts), **options)
    expected = {
        doc_id: (class_id, class_sizes[class_id], class_id != doc_id)
        for doc_id, class_id in class_ids.items()
    }
    assert (
        collect_by_key(result, "doc_id", "class_id", "class_size", "is_duplicate")
        == expected
    )
    assert 1 < len(class_sizes) < len(texts)


def test_matches_brute_force_on_sample_corpus_and_edge_cases(spark):
    assert_matches_brute_force(
        spark, [*read_sample_texts().values(), *EDGE_CASE_TEXTS, "x", "X", "x y"]
    )


@pytest.mark.parametrize(
    ("session", "block_weight"), [("spark", 512), ("strained", 16)]
)
def test_matches_brute_force_on_large_duplicate_groups_and_singletons(
    request, session, block_weight
):
    rng, base_text = random.Random(1), prose(1, 120)
    near_duplicates = [
        replace_words(base_text, *rng.sample(range(0, 120, 6), rng.randint(1, 5)))
        for _ in range(200)
    ]
    texts = (
        near_duplicates
        + [prose(2, 50)] * 150
        + [prose(seed, 50) for seed in range(3, 100)]
    )
    assert_matches_brute_force(
        request.getfixturevalue(session), texts, block_weight=block_weight
    )


def test_threshold_is_inclusive_and_classes_are_transitive(spark):
    words = prose(1, 200).split()
    # The prefixes have 100, 80, 64 and 51 shingles, each a subset of the previous prefix's.
    assert compute_class_ids(
        spark, [" ".join(words[:length]) for length in (104, 84, 68, 55)]
    ) == [0, 0, 0, 3]


def test_similarity_counts_repeated_shingles_and_ignores_case_and_whitespace(spark):
    text = prose(1, 30) + " "
    reformatted = text.upper().replace(" ", "\n\t")
    assert compute_class_ids(
        spark, [text * 10, text * 2, text * 9, reformatted * 2]
    ) == [0, 1, 0, 1]


def test_long_texts_are_compared_without_truncation(spark):
    prefix = prose(1, 100_000)
    texts = [
        f"{prefix} {prose(2, 50_000)}",
        f"{prefix} {prose(3, 50_000)}",
        f"new start {prefix} {prose(2, 45_000)}",
    ]
    assert compute_class_ids(spark, texts) == [0, 1, 0]


def test_handles_duplicate_rows_and_null_ids(spark):
    text_a, text_b = prose(1, 60), prose(2, 60)
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (7, replace_words(text_a, 0)),
        (None, text_a),
        (None, text_a),
        (3, text_b),
    ]
    docs = with_conflicting_columns(create_df(spark, rows), "class_size")
    result = find_near_duplicates(docs)
    assert Counter(
        result.select("doc_id", "class_id", "class_size", "is_duplicate").collect()
    ) == {
        (5, 5, 3, False): 2,
        (7, 5, 3, True): 1,
        (3, 3, 2, False): 1,
        (5, 3, 2, True): 1,
        (None, None, 1, False): 2,
    }
    assert_conflicting_columns_preserved(result)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and Counter(
        values(deduplicated_df, "doc_id")
    ) == {3: 1, 5: 1, None: 2}


@pytest.mark.parametrize("texts", [[], ["only one"]])
def test_empty_or_single_document_input_is_unchanged(spark, texts):
    assert (
        values(drop_near_duplicates(create_documents_df(spark, texts)), "text") == texts
    )
