"""Tests that deduplication removes exactly the repeated passages and keeps their first occurrences."""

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
    with_conflicting_columns,
    words_of,
)
from tillhouse.llm.passages import remove_repeated_passages

PASSAGE = prose("passage", 80)


def deduplicate_texts(spark, texts):
    return collect_in_id_order(
        remove_repeated_passages(create_documents_df(spark, texts)), "text"
    )


def expected_removed_positions(texts, min_words):
    """Return, for each text, the word positions covered by a repeated window or a near-duplicate paragraph."""
    removed = [set() for _ in texts]
    first_doc_by_window = {}
    paragraphs = {}
    for doc_id, text in enumerate(texts):
        words, start = words_of(text), 0
        for pos in range(len(words) - min_words + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[pos : pos + min_words]), doc_id
                )
                != doc_id
            ):
                removed[doc_id].update(range(pos, pos + min_words))
        for line in (text or "").split("\n"):
            if (length := len(words_of(line))) >= min_words:
                paragraphs[doc_id, start, start + length] = set(shingle_bag(line))
            start += length

    def are_similar(left, right):
        return (
            not left.isdisjoint(right) and len(left & right) / len(left | right) >= 0.8
        )

    for (doc_id, start, stop), first_occurrence in brute_force_components(
        paragraphs, are_similar
    ).items():
        if first_occurrence[0] != doc_id:
            removed[doc_id].update(range(start, stop))
    return removed


def assert_matches_reference(spark, texts, min_words=50, **options):
    rows = sorted(
        remove_repeated_passages(
            create_documents_df(spark, texts), min_words=min_words, **options
        ).collect()
    )
    for text, row, removed in zip(
        texts, rows, expected_removed_positions(texts, min_words), strict=True
    ):
        words = words_of(text)
        span_words = [
            word
            for start, stop in row.removed_spans
            for word in words_of(text.encode()[start:stop].decode())
        ]
        assert words_of(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert span_words == [
            words[pos] for pos in sorted(removed)
        ] and row.removed_words == len(removed)
        assert removed or row.text == text
    assert 0 < sum(row.removed_words > 0 for row in rows) < len(rows)


def test_matches_reference_on_sample_corpus_and_edge_cases(spark):
    assert_matches_reference(
        spark, [*read_sample_texts().values(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    )


@pytest.mark.parametrize("min_words", [1, 2, 9])
def test_handles_overlapping_repeats_in_small_vocabulary_texts(spark, min_words):
    rng = random.Random(min_words)
    texts = [
        "".join(
            rng.choices(["é ", "b ", "b\n", "é  "], [8, 8, 1, 1], k=rng.randrange(40))
        )
        for _ in range(80)
    ]
    assert_matches_reference(spark, texts, min_words)


def test_handles_frequent_passage_with_small_edits(strained):
    rng = random.Random(1)
    variants = [
        replace_words(PASSAGE, *rng.sample(range(0, 80, 8), rng.randrange(4)))
        for _ in range(150)
    ]
    texts = [
        prose(seed, 20) + rng.choice(" \n") + variant
        for seed, variant in enumerate(variants)
    ]
    assert_matches_reference(strained, texts, block_weight=16)


def test_removes_near_duplicate_paragraph_without_exact_window_match(spark):
    texts = [
        f"first\n{PASSAGE}",
        f"before\n\n{replace_words(PASSAGE, 40)}\nafter",
        replace_words(PASSAGE, 20, 60).upper(),
    ]
    assert deduplicate_texts(spark, texts) == [texts[0], "before\n\nafter", texts[2]]


def test_removes_passage_within_paragraph_and_across_lines(spark):
    embedded = f"{prose(1, 70)} {PASSAGE} {prose(2, 70)}"
    texts = [PASSAGE, embedded, "intro " + PASSAGE.replace(" ", "\n"), PASSAGE]
    assert deduplicate_texts(spark, texts) == [
        PASSAGE,
        f"{prose(1, 70)} {prose(2, 70)}",
        "intro",
        "",
    ]


def test_minimum_passage_length_defaults_to_fifty_words(spark):
    texts = [
        f"{prose(length, 60)} {' '.join(PASSAGE.split()[:length])} end{length}"
        for length in (80, 49, 50)
    ]
    assert deduplicate_texts(spark, texts) == [*texts[:2], f"{prose(50, 60)} end50"]


def test_keeps_repeats_within_first_document(spark):
    text = f"{PASSAGE}\nmiddle\n{PASSAGE}"
    assert deduplicate_texts(spark, [text, text.replace("middle", "other")]) == [
        text,
        "other",
    ]


def test_removes_passage_at_end_of_long_text(spark):
    long_text = prose(1, 200_000)
    assert deduplicate_texts(spark, [PASSAGE, f"{long_text} {PASSAGE}"]) == [
        PASSAGE,
        long_text,
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, PASSAGE),
        (1, PASSAGE),
        (2, PASSAGE + "\nmore"),
        (2, PASSAGE + "\nmore"),
        (None, PASSAGE),
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(create_df(spark, rows), "removed_words", "cut")
    )
    assert Counter(result.select("doc_id", "text").collect()) == {
        (1, PASSAGE): 2,
        (2, "more"): 2,
        (None, PASSAGE): 1,
    }
    assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_texts(spark, []) == []
