"""Compaction of the streamed sales table, and publishing it as plain Parquet that any consumer can read."""

import logging
import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import InvalidOptionError
from tillhouse.functions.measures import month_of
from tillhouse.model import SALES
from tillhouse.operators.ids import compute_id_stats
from tillhouse.session import create_report_df, get_shuffle_partitions
from tillhouse.sources.commits import KeyedTable
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.lake import WriteDistribution, Lake, LakeTable
from tillhouse.streaming.runner import MAX_FILES_PER_TRIGGER, run_stream
from tillhouse.streaming.sales import streamed_sales_table, upsert_sales

log = logging.getLogger(__name__)

ROWS_PER_FILE = 4_000_000

_MONTH_COLUMN = "sale_month"
_REPORT_SCHEMA = "batches bigint, rows_before bigint, files_before bigint, rows_after bigint, files_after bigint"


def publish_streamed_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    compact_every: int = 4,
    max_files: int = MAX_FILES_PER_TRIGGER,
    every_seconds: int | None = None,
) -> DataFrame:
    """Run the `stream_sales_dedupe` stream and publish the deduplicated sales as plain Parquet partitioned by month.

    After every `compact_every` batches, and at the end, the commits are compacted into one and the changed
    partitions are overwritten. An interruption leaves the published table readable, and the next run updates it.
    Superseded commits are removed if this run wrote them, and otherwise left to retention. Returns monthly
    totals computed from the published files.
    """
    if compact_every < 1:
        raise InvalidOptionError("compact_every must be at least 1.")
    lake = Lake.at(spark, lake_dir)
    streamed_table = streamed_sales_table(lake)
    published_table = lake.table(
        "published", SALES.name, _MONTH_COLUMN, gather=WriteDistribution.NOT
    )
    is_up_to_date = False

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal is_up_to_date
        upsert_sales(streamed_table, batch, batch_id)
        if is_up_to_date := (batch_id + 1) % compact_every == 0:
            _compact(lake, streamed_table, published_table)

    run_stream(
        Dataset(spark, data_dir).stream(SALES, max_files),
        process_batch,
        streamed_table,
        every_seconds,
    )
    if not is_up_to_date:
        _compact(lake, streamed_table, published_table)

    sales = published_table.read(f"{streamed_table.schema}, {_MONTH_COLUMN} date")
    file_counts = sales.groupBy(_MONTH_COLUMN).agg(
        F.count_distinct("_metadata.file_path").alias("file_count")
    )
    metrics_df = sales.withColumns(
        {"units": F.col("quantity"), "null_channels": F.expr("int(channel IS NULL)")}
    )
    totals = compute_id_stats(
        metrics_df,
        SALES.id,
        by=[_MONTH_COLUMN],
        added=["units", "null_channels", "source_rows"],
    )
    return totals.join(file_counts, _MONTH_COLUMN).selectExpr(
        _MONTH_COLUMN,
        "row_count",
        "distinct_ids AS distinct_sales",
        "units",
        "null_channels",
        "source_rows",
        "file_count",
    )


def _compact(
    lake: Lake, streamed_table: KeyedTable, published_table: LakeTable
) -> None:
    size_before = streamed_table.stored_size()
    _publish(
        streamed_table.compact().withColumn(_MONTH_COLUMN, month_of("sold_on")),
        published_table,
    )
    streamed_table.remove_own_superseded()
    sizes = (*size_before, *streamed_table.stored_size())
    log.info("Compacted %d rows in %d files into %d rows in %d files", *sizes)
    report = create_report_df(
        lake.spark, [(streamed_table.next_commit(), *sizes)], _REPORT_SCHEMA
    )
    lake.table("audit", "compactions").append(report.coalesce(1))


def _publish(sales: DataFrame, published_table: LakeTable) -> None:
    """Overwrite the month partitions whose checksums differ, splitting large months across multiple files."""
    source_checksums = _compute_monthly_checksums(sales)
    target_checksums = (
        _compute_monthly_checksums(published_table.read(sales.schema))
        if published_table.exists()
        else {}
    )
    file_counts = [
        (month, math.ceil(row_count / ROWS_PER_FILE))
        for month, (row_count, _) in source_checksums.items()
    ]
    repartitioned_df = (
        sales.join(
            create_report_df(
                sales.sparkSession, file_counts, f"{_MONTH_COLUMN} date, files bigint"
            ),
            _MONTH_COLUMN,
        )
        .repartition(
            get_shuffle_partitions(sales.sparkSession),
            _MONTH_COLUMN,
            F.pmod(F.xxhash64(SALES.id), F.col("files")),
        )
        .select(*sales.columns)
    )
    if not target_checksums:
        published_table.replace(repartitioned_df)
    elif changed_months := [
        month
        for month in source_checksums.keys() | target_checksums.keys()
        if source_checksums.get(month) != target_checksums.get(month)
    ]:
        published_table.replace_partitions(
            repartitioned_df.where(F.col(_MONTH_COLUMN).isin(changed_months))
        )
        published_table.empty_folders(
            target_checksums.keys() - source_checksums.keys(), like=repartitioned_df
        )


def _compute_monthly_checksums(sales: DataFrame) -> dict[date, tuple[int, int]]:
    # xxhash64 skips nulls, so include a null flag for each column.
    row_hash = F.xxhash64(*sales.columns, *map(F.isnull, sales.columns))
    return {
        row[0]: row[1:]
        for row in sales.groupBy(_MONTH_COLUMN)
        .agg(F.count("*"), F.bit_xor(row_hash))
        .collect()
    }
