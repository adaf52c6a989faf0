"""Tests that MinHash similarity estimates are unbiased and LSH banding finds all similar pairs within a bucket."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import brute_force_components, create_df, weighted_jaccard
from tests.support import assert_proportion_close, collect_by_key
from tillhouse.errors import InvalidOptionError
from tillhouse.llm.arrays import Lists, hash_integers
from tillhouse.llm.banding import (
    BandingConfig,
    SimilarityConfig,
    jaccard_matrix,
    find_similarity_classes,
    tune_banding,
)
from tillhouse.llm.minhash import bag_minhash, bags_as_sets, minhash
from tillhouse.llm.text import Words

TRIALS, HASHES = 150, 64
BAG_PAIRS = [
    ({0: 1}, {0: 2}),
    ({0: 3, 1: 5}, {0: 7, 1: 4, 2: 1}),
    ({0: 1000, 1: 1}, {0: 700, 2: 90}),
    (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
    (
        {element: element % 7 + 1 for element in range(300)},
        {element: element % 5 + 1 for element in range(300)},
    ),
]


def make_trial_bags(bags, trials=1):
    """Replicate the bags for each trial, hashing their elements with a different seed per trial."""
    elements = [
        hash_integers(np.array(list(bag)), trial)
        for trial in range(trials)
        for bag in bags
    ]
    weights = np.concatenate([list(bag.values()) for bag in bags] * trials)
    return (
        Lists.of_sizes(np.concatenate(elements), np.array(list(map(len, elements)))),
        weights,
    )


@pytest.mark.parametrize("pair", BAG_PAIRS)
def test_bag_minhash_estimates_weighted_jaccard(pair):
    signatures = bag_minhash(*make_trial_bags(pair, TRIALS), HASHES)
    num_matches = (signatures[::2] == signatures[1::2]).sum()
    assert_proportion_close(
        num_matches, TRIALS * HASHES, weighted_jaccard(*map(Counter, pair))
    )


def test_band_collision_rate_matches_independent_hashes():
    band_keys = np.array(
        BandingConfig(16, 4)
        .keys(minhash(make_trial_bags(BAG_PAIRS[3], 600)[0], HASHES))
        .to_pylist()
    )
    assert_proportion_close((band_keys[::2] == band_keys[1::2]).sum(), 600 * 16, 0.8**4)


def test_signature_is_independent_of_other_bags_in_batch():
    bags = [bag for pair in BAG_PAIRS for bag in pair]
    unbatched_signatures = [
        bag_minhash(*make_trial_bags([bag]), HASHES)[0] for bag in bags
    ]
    assert np.array_equal(
        bag_minhash(*make_trial_bags(bags, 30), HASHES)[: len(bags)],
        unbatched_signatures,
    )


def test_jaccard_matrix_matches_pairwise_weighted_jaccard():
    bags = [Counter(bag) for pair in BAG_PAIRS for bag in pair] + [
        Counter(range(9000)),
        Counter(range(500, 9500)),
    ]
    expected = [[weighted_jaccard(left, right) for right in bags] for left in bags]
    assert (
        jaccard_matrix(list(bags_as_sets(*make_trial_bags(bags)))).tolist() == expected
    )


def test_tuning_maximizes_rows_per_band_at_target_recall():
    assert tune_banding(0.8, 0.9999, 128) == BandingConfig(bands=24, rows=5)
    assert (
        max(BandingConfig(23, 5).recall(0.8), BandingConfig(21, 6).recall(0.8)) < 0.9999
    )
    with pytest.raises(InvalidOptionError):
        tune_banding(0.1, 0.9999, 8)


@pytest.mark.parametrize(("session", "block_weight"), [("spark", 512), ("strained", 7)])
def test_finds_all_similar_pairs_in_hot_bucket(request, session, block_weight):
    """All texts share one bucket whose representative matches none of them, and each matches only a few others."""
    starts = [-100, *random.Random(1).sample(range(260), 150)]
    texts = {
        i: " ".join(map(str, range(start, start + 10)))
        for i, start in enumerate(starts)
    }
    texts_df = create_df(
        request.getfixturevalue(session), texts.items(), "place int, text string"
    )
    sketches_df = texts_df.select(
        "place",
        F.col("place").alias("digest"),
        F.lit(1).alias("bytes"),
        F.lit([7]).alias("bands"),
    )

    similarity_config = SimilarityConfig(
        lambda chunk: Words.of(chunk).hashes(), threshold=0.8
    )
    clusters_df = find_similarity_classes(
        sketches_df,
        lambda candidates_df: candidates_df.join(texts_df, "place"),
        similarity_config,
        block_weight,
    )
    components = brute_force_components(
        dict(enumerate(starts)), lambda left, right: abs(left - right) == 1
    )
    component_sizes = Counter(components.values())
    expected = {
        i: (label, component_sizes[label])
        for i, label in components.items()
        if component_sizes[label] > 1
    }
    assert collect_by_key(clusters_df, "digest", "keeper", "class_size") == expected
