"""Micro-batch stream execution, and partition pruning for state tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import month_of
from tillhouse.sources.commits import AppendTable
from tillhouse.sources.folders import scratch_scope

MAX_FILES_PER_TRIGGER = 1_000
MONTH_COLUMN = "month_no"


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output: AppendTable,
    every_seconds: int | None,
) -> None:
    """Call `process_batch` with each micro-batch of `stream_df` and its batch id.

    The checkpoint is stored inside `output` to keep the table and the batch ids in sync.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            process_batch(batch, batch_id)

    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", f"{output.path}/_progress"
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def with_month(df: DataFrame, date_column: str) -> DataFrame:
    """Add the partition column used by state tables: the month of `date_column` as a yyyymm integer."""
    return df.withColumn(MONTH_COLUMN, F.year(date_column) * 100 + F.month(date_column))


def month_partition_filter(
    batch: DataFrame, date_column: str, days_before: int = 0, days_after: int = 0
) -> Column:
    """Build a partition filter for the months within the given number of days of the batch's dates.

    The months are collected to the driver; their number is bounded by the date range rather than the row count.
    """
    first_month = month_of(F.date_sub(date_column, days_before))
    last_month = month_of(F.date_add(date_column, days_after))
    months = batch.select(
        first_month.alias("first"), last_month.alias("last")
    ).distinct()
    months = months.selectExpr(
        "explode(sequence(first, last, INTERVAL 1 MONTH)) AS month"
    )
    return F.col(MONTH_COLUMN).isin(
        sorted(
            {
                row[MONTH_COLUMN]
                for row in with_month(months, "month").select(MONTH_COLUMN).collect()
            }
        )
    )
