"""Helpers for running vectorised functions on the executors over size-bounded chunks of texts."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import Lists
from tillhouse.session import get_shuffle_partitions

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 23
CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 2048
SUMS_PER_TASK = 16

ChunkFunction = Callable[..., pa.Array]


def iter_chunk_slices(
    values: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices of a string or binary array within both limits. Oversized values get their own slice."""
    byte_offsets = np.cumulative_sum(
        pc.binary_length(values).to_numpy(), dtype=np.int64, include_initial=True
    )
    start = 0
    while start < len(values):
        byte_limit_stop = (
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def chunked_arrow_udf(
    chunk_fn: ChunkFunction, return_type: str, **limits: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `chunk_fn` per chunk, as split by `iter_chunk_slices` on the first column."""
    return chunked_arrow_udf_with_setup(lambda: chunk_fn, return_type, **limits)


def chunked_arrow_udf_with_setup(
    setup_fn: Callable[[], ChunkFunction], return_type: str, **limits: int
) -> Callable[..., Column]:
    """Like `chunked_arrow_udf`, but `setup_fn` creates the chunk function once per non-empty task."""

    def apply_in_chunks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        chunk_fn = None
        for batch in batches:
            chunk_fn = chunk_fn or setup_fn()
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_chunk_slices(columns[0], **limits):
                yield chunk_fn(*[column[row_slice] for column in columns])
        # The Python worker is reused across tasks and would otherwise hold this task's memory while idle.
        chunk_fn = batch = columns = None
        pa.default_memory_pool().release_unused()

    # The UDF is deterministic, but this flag stops Spark from duplicating the call in each expression that uses it.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def reduce_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to leave more executor memory for Python workers.

    Also triggers a full GC, since a JVM otherwise retains the heap it grew during earlier joins and sorts.
    """
    spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    num_cores = spark.sparkContext.defaultParallelism
    spark.range(num_cores, numPartitions=num_cores).selectExpr(
        "reflect('java.lang.System', 'gc')"
    ).collect()


def record(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def tree_sum(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], length: int
) -> np.ndarray:
    """Sum the vectors that `count_fn` returns for each batch, first per partition and then by tree aggregation."""

    def make_aggregator(
        batch_to_vector: Callable[[pa.RecordBatch], np.ndarray],
    ) -> Callable:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(map(batch_to_vector, batches), np.zeros(length))
            if total.any():
                yield pa.record_batch({"total": [total.tobytes()]})

        return sum_partition

    def merge_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        return (
            Lists.from_bytes(batch["total"], np.float64)
            .values.reshape(-1, length)
            .sum(axis=0)
        )

    totals_df = df.mapInArrow(make_aggregator(count_fn), "total binary")
    num_partitions = max(get_shuffle_partitions(df.sparkSession), 2)
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / SUMS_PER_TASK)
        totals_df = totals_df.repartition(num_partitions).mapInArrow(
            make_aggregator(merge_partial_sums), "total binary"
        )
    return sum(
        (np.frombuffer(row.total) for row in totals_df.collect()), np.zeros(length)
    )
