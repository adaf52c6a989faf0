"""Connected components by iterative graph contraction.

In each iteration, every task finds the components of its local edges, each node is mapped to its best-ranked
root across all tasks, and only edges between different roots are kept. Roots are ranked by a new hash in each
iteration, so the node count shrinks by a constant factor even on a single long chain, and the number of iterations
is logarithmic (Bögeholz, Brand and Todor, "In-database Connected Component Analysis", 2020).
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.sources.folders import materialize

MAX_EDGES_IN_MEMORY = 500_000


def connected_components(
    input_edges_df: DataFrame, max_edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return each `node` that has an edge to another node, with its `component` and `component_size`.

    `input_edges_df` has two id columns. A component is identified by its smallest node id. No task holds much
    more than `max_edges_in_memory` edges at once.
    """
    edges_df = _materialize_edges(input_edges_df.toDF("a", "b"))
    root_mappings = []
    while (edge_count := edges_df.count()) > max_edges_in_memory:
        local_roots_df = _find_local_roots(
            edges_df.coalesce(math.ceil(edge_count / max_edges_in_memory)),
            len(root_mappings),
            max_edges_in_memory,
        )
        root_mappings.append(
            materialize(
                local_roots_df.groupBy("node").agg(
                    F.min_by("root", "rank").alias("root")
                )
            )
        )
        mapped_edges_df = lookup(
            edges_df, root_mappings[-1].toDF("a", "root_a"), "a", spread_by="b"
        )
        mapped_edges_df = lookup(
            mapped_edges_df,
            root_mappings[-1].toDF("b", "root_b"),
            "b",
            spread_by="a",
            like=edges_df,
        )
        edges_df = _materialize_edges(
            mapped_edges_df.selectExpr("root_a AS a", "root_b AS b")
        )

    # The remaining edges fit in one chunk. Resolving the mappings in reverse order joins each of them only once.
    roots_df = materialize(
        _find_local_roots(
            edges_df.coalesce(1), len(root_mappings), max_edges_in_memory
        ).drop("rank")
    )
    for mapping_df in reversed(root_mappings):
        resolved_df = lookup(
            mapping_df, roots_df.toDF("root", "last_root"), "root", spread_by="node"
        )
        roots_df = materialize(
            resolved_df.selectExpr("node", "coalesce(last_root, root) AS root")
        )
    components_df = roots_df.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup(roots_df, components_df, "root", spread_by="node").select(
        "node", "component", "component_size"
    )


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    normalized_df = edges_df.where("a != b").selectExpr(
        "bigint(least(a, b)) AS a", "bigint(greatest(a, b)) AS b"
    )
    return materialize(normalized_df.distinct())


def _find_local_roots(
    edges_df: DataFrame, iteration: int, max_edges_in_memory: int
) -> DataFrame:
    """Map each node in each chunk of edges to the best-ranked node it is connected to within that chunk."""

    def find_chunk_roots(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[column].to_numpy() for column in ("a", "b") for batch in chunk]
        )
        hashes = pd.util.hash_array(endpoints ^ iteration)
        ranks, first_indices, inverse_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        a, b = inverse_indices.reshape(2, -1)
        root = np.arange(len(ranks))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        nodes = endpoints[first_indices]
        return pa.record_batch(
            {
                "node": nodes,
                "root": nodes[root],
                "rank": (ranks[root] >> 1).astype(np.int64),
            }
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            for start in range(0, len(batch), max_edges_in_memory):
                chunk.append(batch.slice(start, max_edges_in_memory))
                if sum(map(len, chunk)) >= max_edges_in_memory:
                    yield find_chunk_roots(chunk)
                    chunk = []
        if chunk:
            yield find_chunk_roots(chunk)

    return edges_df.mapInArrow(
        process_partition, "node bigint, root bigint, rank bigint"
    )
