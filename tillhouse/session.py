"""Spark session setup and session utilities shared by the jobs."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 8

# Session config key and default for the target rows per partition in `estimate_num_partitions`.
ROWS_PER_TASK_SETTING = "spark.tillhouse.rowsPerTask"
ROWS_PER_TASK = 500_000

# The JVM doesn't JIT-compile methods over 8,000 bytes. This limit makes Spark generate several smaller ones.
CODEGEN_METHOD_LIMIT = ("spark.sql.codegen.hugeMethodLimit", "8000")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Each application runs a single job, whose steps and batches reuse the same generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session for a job. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(*CODEGEN_METHOD_LIMIT)
    builder = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate the partitions needed to sort or aggregate `row_count` rows while keeping partition size bounded.

    Spark sizes partitions by compressed bytes, which can put millions of narrow rows into one hash table or sort.
    """
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


def is_broadcastable(df: DataFrame, times: int = 1) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold multiplied by `times`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold * times
    )


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from rows built on the driver, such as one summary row per step."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_STEPS,
) -> list[Result]:
    """Run `func` on each item in a thread pool, submitting in order, so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
