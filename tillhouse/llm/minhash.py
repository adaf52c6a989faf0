"""MinHash and BagMinHash signatures, whose components match with probability equal to the Jaccard similarity."""

import numpy as np

from tillhouse.llm.arrays import Lists, hash_integers

# Poisson arrival times use integer ticks so that results don't depend on how many points are drawn per batch.
TICKS_PER_UNIT = 2.0**44
POINTS_PER_ROUND = 1 << 14
MAX_POINTS_PER_PROCESS = 256


def minhash(sets: Lists, num_hashes: int) -> np.ndarray:
    """Return the minimum of each non-empty set of hashes under each of `num_hashes` random permutations."""
    elements = (sets.values >> 32).astype(np.uint32)
    multipliers, shifts = (
        hash_integers(np.arange(num_hashes), salt).astype(np.uint32) for salt in (1, 2)
    )
    signatures = np.empty((len(sets), num_hashes), np.uint32)
    for i in range(num_hashes):
        permuted = elements * (multipliers[i] | 1) + shifts[i]
        signatures[:, i] = np.minimum.reduceat(permuted, sets.offsets[:-1])
    return signatures


def bag_minhash(elements: Lists, weights: np.ndarray, num_hashes: int) -> np.ndarray:
    """Compute BagMinHash (Ertl, 2018) for non-empty multisets, given as distinct hashes with positive integer weights.

    Each weight level 1, 2, ... of each element has a unit-rate Poisson process whose points are assigned to random
    signature components. A component stores the earliest arrival among the levels covered by the multiset's weights.
    That arrival is equally likely to come from any level in the union of two multisets, so their components match
    with probability sum(min(weights)) / sum(max(weights)), the weighted Jaccard similarity.

    Rather than being simulated individually, levels form the leaves of a binary tree, with one process for each
    subtree {1}, {2}, {3, 4}, {5, ..., 8}, etc. that a weight overlaps. Each point is assigned to a random leaf and
    accepted if that leaf is within the weight. A process stops once it passes the maximum value in its signature,
    so most elements of a long text draw only one point.
    """
    subtrees = Lists.ranges(0, np.frexp(weights - 1)[1] + 1)
    first_level = (1 << subtrees.values) >> 1
    num_leaves = np.maximum(first_level, 1)
    leaf_limits = subtrees.spread(weights) - first_level
    seeds = hash_integers(subtrees.spread(elements.values), subtrees.values)
    bag_indices = subtrees.spread(elements.rows())

    signatures = np.full((len(elements), num_hashes), np.iinfo(np.int64).max)
    last_arrivals = np.zeros(len(seeds), np.int64)
    num_drawn = 0
    while len(seeds):
        num_points = min(max(POINTS_PER_ROUND // len(seeds), 1), MAX_POINTS_PER_PROCESS)
        random_bits = hash_integers(
            seeds, np.arange(num_drawn, num_drawn + num_points)[:, None]
        )
        interarrival_times = -np.log(((random_bits >> 11) + 1) * 2.0**-53) * (
            TICKS_PER_UNIT / num_leaves
        )
        arrivals = last_arrivals + interarrival_times.astype(np.int64).cumsum(axis=0)
        assignment_bits = (hash_integers(random_bits) >> 1).view(np.int64)
        components = (assignment_bits >> 31) * num_hashes >> 32
        is_accepted = (assignment_bits & (num_leaves - 1)) < leaf_limits
        np.minimum.at(
            signatures.ravel(),
            (bag_indices * num_hashes + components)[is_accepted],
            arrivals[is_accepted],
        )

        active = np.flatnonzero(arrivals[-1] < signatures.max(axis=1)[bag_indices])
        seeds = seeds[active]
        bag_indices = bag_indices[active]
        num_leaves = num_leaves[active]
        leaf_limits = leaf_limits[active]
        last_arrivals = arrivals[-1, active]
        num_drawn = num_drawn + num_points
    return signatures


def bags_as_sets(elements: Lists, weights: np.ndarray) -> Lists:
    """Expand multisets into sets with one element per unit of weight, reducing weighted Jaccard to unweighted."""
    levels = Lists.ranges(0, weights)
    return Lists(
        hash_integers(levels.spread(elements.values), levels.values),
        levels.offsets[elements.offsets],
    )
