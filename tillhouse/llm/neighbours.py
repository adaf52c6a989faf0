"""Exact k-nearest-neighbour search using a block matrix join on quantised vectors.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is searched independently. Dot
products of int8 codes approximate every distance within a known error bound. A pair is pruned only if its lower
bound exceeds the query's k-th smallest upper bound, so no true neighbour is lost. The few remaining pairs are
rescored on the original vectors, and the per-block top-k results are combined with a heap merge.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import InvalidOptionError
from tillhouse.llm.arrays import Lists
from tillhouse.llm.columns import quoted_col
from tillhouse.session import get_shuffle_partitions

BLOCK_ROWS = 8192
QUERIES_PER_TILE = 128
DISTANCE_BATCH_ELEMENTS = 1 << 21
# float32 sums up to 1,040 products of int8 codes exactly and, unlike int8, has fast matrix multiplication.
EXACT_DIMENSIONS = 1024
# Tolerance for float64 rounding error in the distance bounds, relative to the vector norm.
ROUNDING_TOLERANCE = 1e-6

_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to `k` nearest candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    The score is the double-precision Euclidean distance, with ties broken by ascending id. Candidates with the
    query's id or a different dimension are excluded. Rows are skipped if the id is null or the vector is null,
    empty, all zeros, or contains a null or non-finite value. Rows that share an id are deduplicated by minimum
    distance. Other columns are ignored. Blocks are assigned by hashing the id, so identical vectors don't cause skew.
    """
    if k < 1 or block_rows < 1:
        raise InvalidOptionError("k and block_rows must be at least 1.")
    num_query_blocks, num_candidate_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    )
    num_partitions = get_shuffle_partitions(candidates.sparkSession)

    def hash_to_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")

    def explode_block_ids(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def group_by_block_pair(
        df: DataFrame, query_block: Column, candidate_block: Column
    ):
        blocked_df = _filter_valid_vectors(df, vec_id, vector).select(
            "*", query_block.alias("row"), candidate_block.alias("column")
        )
        # Fix the partition count, since AQE would coalesce partitions by byte size, which understates the compute cost.
        return blocked_df.repartition(
            num_partitions, "row", "column", "dimensions"
        ).groupBy("row", "column", "dimensions")

    query_groups = group_by_block_pair(
        queries,
        hash_to_block(num_query_blocks),
        explode_block_ids(num_candidate_blocks),
    )
    candidate_groups = group_by_block_pair(
        candidates,
        explode_block_ids(num_query_blocks),
        hash_to_block(num_candidate_blocks),
    )
    block_results = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda left, right: _search_block(left, right, k),
        "query_id bigint, scores array<double>, ids array<bigint>",
    )
    sorted_df = block_results.repartition("query_id").sortWithinPartitions("query_id")
    return sorted_df.mapInArrow(
        lambda batches: _merge_top_k(batches, k),
        "query_id bigint, rank int, vec_id bigint, score double",
    )


@dataclass(frozen=True)
class Quantised:
    """Vectors quantised to int8 `codes` with a per-vector `scale`. `error` bounds each vector's reconstruction error."""

    codes: np.ndarray
    scale: np.ndarray
    squared_length: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        scale = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
        codes = np.rint(vectors / scale[:, None]).astype(np.int8)
        dequantised = codes * scale[:, None]
        squared_length = np.square(dequantised).sum(axis=1)
        error = np.linalg.norm(
            vectors - dequantised, axis=1
        ) + ROUNDING_TOLERANCE * np.sqrt(squared_length)
        return cls(codes, scale, squared_length, error)

    def distance_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the original vectors' pairwise distances, using the triangle inequality."""
        products = np.zeros((len(self.codes), len(other.codes)))
        for start in range(0, self.codes.shape[1], EXACT_DIMENSIONS):
            dim_slice = slice(start, start + EXACT_DIMENSIONS)
            products += (
                self.codes[:, dim_slice].astype(np.float32)
                @ other.codes[:, dim_slice].astype(np.float32).T
            )
        squared_distance = (
            self.squared_length[:, None]
            + other.squared_length
            - 2 * products * self.scale[:, None] * other.scale
        )
        distance = np.sqrt(np.maximum(squared_distance, 0))
        error = self.error[:, None] + other.error
        return distance - error, distance + error


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    vectors = df.select(
        quoted_col(vec_id).cast("bigint").alias("id"),
        quoted_col(vector).alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return vectors.where(is_valid).withColumn("dimensions", F.size("vector"))


def _block_to_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = block["vector"].combine_chunks().flatten().to_numpy()
    return block["id"].to_numpy(), values.astype(np.float64).reshape(len(block), -1)


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the sorted `scores` and `ids` of each query's nearest candidates within one block."""
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "scores": pa.list_(pa.float64()),
            "ids": pa.list_(pa.int64()),
        }
    )
    if not len(queries) or not len(candidates):
        return schema.empty_table()
    ids, vectors = _block_to_matrix(candidates)
    quantised = Quantised.of(vectors)
    # Duplicate ids could fill the top k, so keep one extra result for each duplicate row.
    limit = min(k + len(ids) - len(np.unique(ids)), len(ids))
    tiles = []
    for start in range(0, len(queries), QUERIES_PER_TILE):
        query_ids, query_vectors = _block_to_matrix(
            queries.slice(start, QUERIES_PER_TILE)
        )
        lower, upper = Quantised.of(query_vectors).distance_bounds(quantised)
        is_self_match = query_ids[:, None] == ids
        upper[is_self_match] = np.inf
        is_pruned = lower > np.partition(upper, limit - 1, axis=1)[:, [limit - 1]]
        rows, columns = np.nonzero(~(is_self_match | is_pruned))
        scores = _distances(query_vectors, vectors, rows, columns)
        sorted_indices = Lists.of_sizes(
            np.lexsort((ids[columns], scores, rows)),
            np.bincount(rows, None, len(lower)),
        )
        top_indices = sorted_indices.where(
            Lists.ranges(0, sorted_indices.sizes).values < limit
        )
        result_arrays = [
            top_indices.holding(values[top_indices.values]).to_arrow()
            for values in (scores, ids[columns])
        ]
        tiles.append(pa.table([query_ids, *result_arrays], schema=schema))
    return pa.concat_tables(tiles)


def _distances(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    squared_distances = np.empty(len(rows))
    batch_size = max(1, DISTANCE_BATCH_ELEMENTS // left.shape[1])
    for start in range(0, len(rows), batch_size):
        batch_slice = slice(start, start + batch_size)
        squared_distances[batch_slice] = np.square(
            left[rows[batch_slice]] - right[columns[batch_slice]]
        ).sum(axis=1)
    return np.sqrt(squared_distances)


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's sorted per-block results into its top `k`, holding only two lists at a time."""

    def iter_ranked_neighbours() -> Iterator[tuple]:
        block_results = (row for batch in batches for row in batch.to_pylist())
        for query_id, query_results in groupby(block_results, itemgetter("query_id")):
            top_k = {}
            for result in query_results:
                merged, top_k = (
                    heapq.merge(
                        zip(top_k.values(), top_k), zip(result["scores"], result["ids"])
                    ),
                    {},
                )
                for score, neighbour in merged:
                    top_k.setdefault(neighbour, score)
                    if len(top_k) == k:
                        break
            yield from (
                (query_id, rank, *neighbour)
                for rank, neighbour in enumerate(top_k.items(), 1)
            )

    rows = iter_ranked_neighbours()
    while chunk := list(islice(rows, BLOCK_ROWS)):
        yield pa.record_batch(list(zip(*chunk)), schema=_RESULT_SCHEMA)
