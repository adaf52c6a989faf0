"""Tests that the block join returns the same nearest neighbours as a brute-force search."""

import math

import numpy as np
import pytest

from tests.llm.support import create_df, with_conflicting_columns
from tests.support import assert_same_rows
from tillhouse.llm.neighbours import Quantised, find_nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>"


def search(spark, rows, query_filter="true", **options):
    vectors = create_df(spark, rows, SCHEMA)
    return sorted(
        map(
            tuple,
            find_nearest_neighbours(
                vectors.where(query_filter), vectors, **options
            ).collect(),
        )
    )


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        distances = np.sqrt(np.square(vectors[query_id] - vectors).sum(axis=1)).tolist()
        candidates = sorted(
            (distance, vec_id)
            for vec_id, distance in enumerate(distances)
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(candidates[:k], 1)
        )


def random_vectors(num_rows, dimensions, spread=0.0):
    rng = np.random.default_rng(num_rows)
    return (
        rng.standard_normal((num_rows, dimensions))
        * 10 ** rng.normal(0, spread, (num_rows, 1))
    ).astype(np.float32)


@pytest.mark.parametrize(
    "vectors",
    [
        random_vectors(600, 24),
        random_vectors(300, 8, spread=8),
        random_vectors(300, 16) * 1e-3 + 100,
        random_vectors(60, 2500),
        np.concatenate([random_vectors(200, 8), np.ones((100, 8), np.float32)]),
    ],
    ids=[
        "plain",
        "lengths far apart",
        "closer than one int8 step",
        "many dimensions",
        "a third identical",
    ],
)
@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_neighbours_match_brute_force(spark, vectors, block_rows):
    actual = search(
        spark, enumerate(vectors.tolist()), "vec_id % 3 = 0", block_rows=block_rows
    )
    assert_same_rows(
        actual,
        brute_force_neighbours(vectors.astype(float), range(0, len(vectors), 3), 10),
    )


def test_bounds_contain_exact_distance_and_prune_most_pairs():
    vectors = random_vectors(2000, 64).astype(float)
    lower, upper = Quantised.of(vectors[:20]).distance_bounds(Quantised.of(vectors))
    exact_distances = np.linalg.norm(vectors[:20, None] - vectors, axis=2)
    assert (lower <= exact_distances).all() and (exact_distances <= upper).all()
    assert (lower <= np.sort(upper)[:, [10]]).mean() < 0.02


def test_breaks_ties_by_lowest_id_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(0, [1.0, 1.0]), (7, [1.0, 2.0]), (3, [2.0, 1.0]), (5, [1.0, 1.0])]
    assert search(spark, rows, "vec_id = 0") == [
        (0, 1, 5, 0.0),
        (0, 2, 3, 1.0),
        (0, 3, 7, 1.0),
    ]


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (100, [3.0, 0.0]),
        (101, [0.0, 4.0]),
        (None, [3.0, 0.0]),
        *enumerate(invalid_vectors),
    ]
    assert search(spark, rows) == [(100, 1, 101, 5.0), (101, 1, 100, 5.0)]


def test_duplicate_ids_are_counted_once(spark):
    rows = [(0, [1.0])] * 2 + [(1, [2.0])] * 5 + [(1, [9.0]), (2, [3.0]), (3, [4.0])]
    assert search(spark, rows, "vec_id = 0", k=2) == [(0, 1, 1, 1.0), (0, 2, 2, 2.0)]


def test_empty_input_returns_no_rows_and_extra_columns_are_ignored(spark):
    vectors = with_conflicting_columns(
        create_df(spark, [(1, [1.0]), (2, [3.0])], SCHEMA), "rank", "score", "vector"
    )
    assert find_nearest_neighbours(vectors.limit(0), vectors).isEmpty()
    assert find_nearest_neighbours(vectors, vectors.limit(0)).isEmpty()
    assert sorted(find_nearest_neighbours(vectors, vectors).collect()) == [
        (1, 1, 2, 2.0),
        (2, 1, 1, 2.0),
    ]
