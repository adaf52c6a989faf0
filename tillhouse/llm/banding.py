"""Cluster similar texts by MinHash signature using LSH banding, exact verification and connected components.

Texts whose signatures match on an entire band share a bucket, whose first text is its leader. A star is the
union of all buckets with the same leader, so every candidate pair falls within a star. Pairs are never
materialized. Instead, a task takes a tile (a bounded set of texts), computes its exact pairwise similarities
with one matrix product, and emits at most one edge per text.

Most stars fit in one tile. A large star is hash-partitioned into blocks, each of which forms a tile with the
leader. This connects a group of near-duplicates in linear time. Members still outside the star's main cluster
are then compared with all its other blocks, so every candidate pair that could merge two clusters is verified.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import InvalidOptionError
from tillhouse.llm.arrays import Lists, hash_integers
from tillhouse.llm.sparse import sparse_lookup
from tillhouse.llm.tasks import CHUNK_ROWS, iter_chunk_slices
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.sources.folders import materialize

# A block holds about this many short texts, or fewer long ones: a text weighs 1, plus 1 per full BYTES_PER_WEIGHT.
BLOCK_WEIGHT = 512
BYTES_PER_WEIGHT = 2048
ELEMENTS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class BandingConfig:
    """LSH parameters for signatures split into `bands` bands of `rows` hashes each."""

    bands: int
    rows: int

    @property
    def hashes(self) -> int:
        return self.bands * self.rows

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity share a bucket."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, signatures: np.ndarray) -> pa.ListArray:
        """Return one bucket key per band for each row of `signatures`."""
        band_hashes = hash_integers(signatures, np.arange(self.hashes)).reshape(
            -1, self.rows
        )
        return Lists.of_sizes(
            band_hashes.sum(axis=1), np.full(len(signatures), self.bands)
        ).to_arrow()


def tune_banding(threshold: float, recall: float, max_hashes: int) -> BandingConfig:
    """Choose the longest bands that reach `recall` at `threshold`, to minimize false positives."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise InvalidOptionError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
        )
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if BandingConfig(bands, rows).recall(threshold) >= recall:
                return BandingConfig(bands, rows)
    raise InvalidOptionError(
        f"{max_hashes} hashes can't reach a recall of {recall} at a similarity of {threshold}."
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar if the Jaccard index of their distinct `elements` is at least `threshold`."""

    elements: Callable[[pa.Array], Lists]
    threshold: float


def find_similarity_classes(
    sketches: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    similarity: SimilarityConfig,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return the `class_size` and `keeper` (minimum `place`) for each `digest` in a multi-member cluster.

    `sketches` has one row per text, with its `place` (any orderable type), a `digest` shared only by exact
    duplicates, its size in `bytes` and its `bands`. `fetch_texts` adds a `text` column by looking up `place`.
    Only texts that share a bucket are fetched, and exact duplicates are fetched once.
    """
    unique_sketches = sketches.groupBy("digest").agg(
        F.min("place").alias("place"),
        F.count("*").alias("copies"),
        F.any_value(F.floor(F.col("bytes") / BYTES_PER_WEIGHT) + 1).alias("weight"),
        F.any_value("bands").alias("bands"),
    )
    # Item IDs follow `place` order, so the smallest ID in a cluster identifies the record to keep.
    items = materialize(
        unique_sketches.orderBy("place", "digest").withColumn(
            "item", F.monotonically_increasing_id()
        )
    )
    members = _get_star_members(items)
    candidates = items.select("item", "place").join(members, "item", "left_semi")
    texts = materialize(fetch_texts(materialize(candidates)).select("item", "text"))

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_texts = (
            tiles.join(texts, "item").repartition("tile").sortWithinPartitions("tile")
        )
        return materialize(
            tile_texts.mapInArrow(
                lambda batches: _find_spanning_edges(batches, similarity),
                "a bigint, b bigint",
            )
        )

    stars = members.groupBy("leader").agg(
        F.ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    large_stars = materialize(stars.where("blocks > 1"))
    members = lookup(members, large_stars, "leader", spread_by="item")
    edges = find_edges(_build_leader_tiles(members))
    components = connected_components(edges).withColumnRenamed("node", "item")
    if not large_stars.isEmpty():
        extra_edges = find_edges(
            _build_unmatched_tiles(
                members.where("blocks > 1"), components, block_weight
            )
        )
        if not extra_edges.isEmpty():
            components = connected_components(
                edges.union(extra_edges)
            ).withColumnRenamed("node", "item")

    clustered = (
        items.drop("bands")
        .join(components, "item", "left")
        .where("copies > 1 OR component IS NOT NULL")
    )
    clustered = materialize(
        clustered.withColumn("component", F.coalesce("component", "item"))
    )
    clusters = clustered.groupBy("component").agg(
        F.min("place").alias("keeper"), F.sum("copies").alias("class_size")
    )
    return lookup(clustered, clusters, "component", spread_by="item").select(
        "digest", "keeper", "class_size"
    )


def _get_star_members(items: DataFrame) -> DataFrame:
    """Return distinct (`item`, `weight`, `leader`) rows for buckets with multiple items, leaders included."""
    item_buckets = items.select(F.explode("bands").alias("bucket"), "item", "weight")
    buckets = item_buckets.groupBy("bucket").agg(
        F.min("item").alias("leader"), F.count("*").alias("members")
    )
    shared_buckets = materialize(buckets.where("members > 1").drop("members"))
    return materialize(
        sparse_lookup(
            item_buckets, shared_buckets, "bucket", spread_by="item", how="inner"
        )
        .drop("bucket")
        .distinct()
    )


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("leader", "item"), num_blocks)


def _tile_id(left_block: Column, right_block: Column) -> Column:
    """Hash the leader and an unordered block pair to a tile ID. Collisions are harmless: they just merge tiles."""
    return F.xxhash64(
        "leader", F.least(left_block, right_block), F.greatest(left_block, right_block)
    ).alias("tile")


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    num_blocks = F.coalesce("blocks", F.lit(1))
    block_ids = F.when(
        F.col("item") == F.col("leader"), F.sequence(F.lit(0), num_blocks - 1)
    ).otherwise(F.array(_block_id(num_blocks)))
    return members.withColumn("block", F.explode(block_ids)).select(
        "item", _tile_id(F.col("block"), F.col("block"))
    )


def _build_unmatched_tiles(
    members: DataFrame, components: DataFrame, block_weight: int
) -> DataFrame:
    """Build tiles pairing each block of members outside a star's main cluster with every block of that star."""
    clustered = members.join(components, "item", "left")
    clustered = materialize(
        clustered.select(
            "leader", "item", "weight", F.coalesce("component", "item").alias("class")
        )
    )
    stars = (
        clustered.groupBy("leader", "class")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("leader")
        .agg(
            F.max_by("class", F.struct("weight", "class")).alias("main"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
                "outer_blocks"
            ),
            F.ceil(F.max("weight") / block_weight).alias("inner_blocks"),
        )
    )
    candidates = lookup(
        clustered,
        materialize(stars.where("outer_blocks > 0")),
        "leader",
        spread_by="item",
        how="inner",
    )
    is_unmatched = F.col("class") != F.col("main")
    unmatched_blocks = F.col("outer_blocks")
    main_blocks = F.col("inner_blocks")
    block_id = F.when(is_unmatched, _block_id(unmatched_blocks)).otherwise(
        unmatched_blocks + _block_id(main_blocks)
    )
    partner_ids = F.sequence(
        F.lit(0),
        F.when(is_unmatched, unmatched_blocks + main_blocks).otherwise(unmatched_blocks)
        - 1,
    )
    return candidates.withColumn("partner", F.explode(partner_ids)).select(
        "item", _tile_id(block_id, F.col("partner"))
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield edges spanning the connected components of each tile. Input rows must be sorted by tile."""

    def iter_rows() -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            for chunk in (
                batch[chunk_slice] for chunk_slice in iter_chunk_slices(batch["text"])
            ):
                yield from zip(
                    chunk["tile"].to_pylist(),
                    chunk["item"].to_pylist(),
                    similarity.elements(chunk["text"]),
                )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, tile in groupby(iter_rows(), itemgetter(0)):
            _, items, sets = zip(*tile)
            roots = _component_roots(jaccard_matrix(sets) >= similarity.threshold)
            yield from (
                (item, items[root])
                for item, root in zip(items, roots)
                if item != items[root]
            )

    edges = iter_edges()
    while edge_batch := list(islice(edges, CHUNK_ROWS)):
        yield pa.record_batch(list(zip(*edge_batch)), ["a", "b"])


def jaccard_matrix(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise Jaccard indices of non-empty sets. Only shared elements enter the incidence matrix."""
    elements = Lists.of_sizes(
        np.concatenate(sets), np.array([len(element_set) for element_set in sets])
    )
    order = np.argsort(elements.values)
    is_run_start = np.concatenate(
        [[True], np.diff(elements.values[order]) != 0, [True]]
    )
    is_shared = ~(is_run_start[:-1] & is_run_start[1:])
    rows = elements.rows()[order[is_shared]]
    columns = np.cumsum(is_run_start[:-1][is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)))
    num_shared = columns.max(initial=-1) + 1
    for start in range(0, num_shared, ELEMENTS_PER_PRODUCT):
        entries = slice(
            *np.searchsorted(columns, [start, start + ELEMENTS_PER_PRODUCT])
        )
        incidence = np.zeros(
            (len(sets), min(ELEMENTS_PER_PRODUCT, num_shared - start)), np.float32
        )
        incidence[rows[entries], columns[entries] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes := elements.sizes)
    return intersections / (sizes[:, None] + sizes - intersections)


def _component_roots(adjacency: np.ndarray) -> list[int]:
    """Return the smallest node in each node's component. `adjacency` must be symmetric with a true diagonal."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while (
        (min_roots := np.where(adjacency, roots, len(roots)).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    return roots.tolist()
