"""Resumable batch loading of large tables, so an interruption loses at most one batch of work."""

import hashlib
import logging
import math
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import InvalidOptionError, JobFailedError
from tillhouse.functions.measures import month_of, sum_columns
from tillhouse.model import SALES, Table, get_table
from tillhouse.operators.ids import compute_id_stats
from tillhouse.operators.ordered import (
    with_sliced_window_columns,
    with_row_number,
    running_sum,
)
from tillhouse.plans.loading.counts import COUNTS_SCHEMA, reconcile_counts
from tillhouse.session import create_report_df
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.folders import is_same, materialize
from tillhouse.sources.lake import Lake
from tillhouse.sources.stores import ParquetStore, TableStore, get_target_store

log = logging.getLogger(__name__)


def insert_batch_plan(
    spark: SparkSession, data_dir: str, *, batch_rows: int = 10_000
) -> DataFrame:
    """Split sales into fixed-size insert batches ordered by ID, and report cumulative progress after each.

    The plan identifies a failed batch's ID range. Duplicate rows are counted, so an ID can span several batches.
    """
    # The secondary sort key lets duplicates of one ID span several slices, however many duplicates there are.
    ids_df = (
        Dataset(spark, data_dir)
        .raw(SALES)
        .select("sale_id", F.hash("_metadata.row_index").alias("tie_break"))
    )
    batch_no = F.expr(f"(position - 1) DIV {batch_rows} + 1").alias("batch_no")
    batches = with_row_number(ids_df, ids_df.columns).groupBy(batch_no)
    return batches.agg(
        F.min("sale_id").alias("first_sale_id"),
        F.max("sale_id").alias("last_sale_id"),
        F.count("*").alias("row_count"),
        F.max("position").alias("rows_so_far"),
        F.expr("100 * max(position) / max(total_rows) AS percent_done"),
    )


def load_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str,
    lake_dir: str | None = None,
    commit_rows: int | None = None,
) -> DataFrame:
    """Load a table unchanged, committing `commit_rows` rows at a time, and verify the row count.

    The target is the configured database, falling back to the lake's `warehouse` zone. Their default commit sizes
    are 1 million and 500 million rows respectively. Rerunning an interrupted load resumes after the last commit,
    unless the source files have changed, in which case the target is overwritten.
    """
    target = get_target_store(Lake.at(spark, lake_dir))
    loaded_rows = load_in_batches(
        Dataset(spark, data_dir), get_table(table), target, commit_rows
    )
    actual_counts_df = create_report_df(
        spark, [(table, target.count(table))], COUNTS_SCHEMA
    )
    return reconcile_counts(actual_counts_df, {table: loaded_rows}, tolerance=0.0)


def load_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    stop_after: int = 1,
) -> DataFrame:
    """Simulate a restart: stop the sales load after `stop_after` batches, resume it, and aggregate the target.

    Any rows lost or duplicated by the restart show up in the monthly totals.
    """
    dataset = Dataset(spark, data_dir)
    target = get_target_store(Lake.at(spark, lake_dir))
    # Reduce the batch size for small tables so the interruption still happens mid-load.
    batch_rows = max(
        1,
        min(
            target.rows_per_commit,
            math.ceil(dataset.raw(SALES).count() / (stop_after + 1)),
        ),
    )
    load_in_batches(dataset, SALES, target, batch_rows, max_batches=stop_after)
    load_in_batches(dataset, SALES, target, batch_rows)
    loaded_df = target.read(SALES.name, dataset.raw(SALES).schema).withColumns(
        {
            "sale_month": month_of("sold_on"),
            "units": F.col("quantity"),
            "null_channels": F.expr("int(channel IS NULL)"),
        }
    )
    totals_df = compute_id_stats(
        loaded_df, SALES.id, by=["sale_month"], added=["units", "null_channels"]
    )
    return totals_df.selectExpr(
        "sale_month",
        "row_count",
        "distinct_ids AS distinct_sales",
        "units",
        "null_channels",
    )


def load_in_batches(
    dataset: Dataset,
    table: Table,
    target: TableStore,
    batch_rows: int | None = None,
    max_batches: int | None = None,
) -> int:
    """Commit up to `max_batches` pending batches to `target` and return the total number of rows loaded so far.

    A batch is a contiguous row range in the source files, so it is deterministic, needs no shuffle, and reads
    only the files it overlaps. If the files have changed since an interrupted run, the load restarts from scratch.
    """
    if isinstance(target, ParquetStore) and is_same(
        dataset.spark, dataset.folder, target.folder
    ):
        raise JobFailedError(
            "The load would empty the table that it reads; choose another lake."
        )
    batch_rows = target.rows_per_commit if batch_rows is None else batch_rows
    if batch_rows < 1:
        raise InvalidOptionError("A commit must hold at least one row.")
    source_df = dataset.raw(table)
    files_df = _list_files_with_offsets(source_df)
    total_rows, fingerprint = files_df.agg(
        *sum_columns("rows"), F.bit_xor(F.xxhash64(*files_df.columns))
    ).first()
    load_id = (
        "load_"
        + hashlib.sha256(
            repr((fingerprint, total_rows, batch_rows)).encode()
        ).hexdigest()[:32]
    )

    def get_row_range(batch_no: int) -> range:
        return range(total_rows)[(batch_no - 1) * batch_rows : batch_no * batch_rows]

    committed_batches = target.resume_load(table.name, source_df, load_id)
    loaded_rows = sum(len(get_row_range(batch_no)) for batch_no in committed_batches)
    # An empty source still gets one batch so that the target table is created.
    pending_batches = (
        batch_no
        for batch_no in range(1, max(math.ceil(total_rows / batch_rows), 1) + 1)
        if batch_no not in committed_batches
    )
    for batch_no in islice(pending_batches, max_batches):
        row_range = get_row_range(batch_no)
        target.commit_batch(
            table.name,
            load_id,
            batch_no,
            _read_rows(source_df, files_df, row_range),
            len(row_range),
        )
        loaded_rows += len(row_range)
        log.info(
            "%s: %d of %d rows loaded (%.1f%%)",
            table.name,
            loaded_rows,
            total_rows,
            100 * loaded_rows / max(total_rows, 1),
        )
    return loaded_rows


def _list_files_with_offsets(source_df: DataFrame) -> DataFrame:
    """Return each file's `path`, modification time (`modified`), row count (`rows`) and cumulative count (`end`)."""
    modified = F.unix_micros("_metadata.file_modification_time").alias("modified")
    files_df = source_df.groupBy(
        F.col("_metadata.file_path").alias("path"), modified
    ).agg(F.count("*").alias("rows"))
    return materialize(
        with_sliced_window_columns(files_df, [], ["path"], end=running_sum("rows"))
    )


def _read_rows(
    source_df: DataFrame, files_df: DataFrame, row_range: range
) -> DataFrame:
    """Read the rows in `row_range`, indexed from 0 across all files. Only overlapping files are listed and read."""
    if not row_range:
        return source_df.limit(0)
    batch_files = sorted(
        files_df.where(
            f"end > {row_range.start} AND end - rows < {row_range.stop}"
        ).collect()
    )
    first_file = batch_files[0]
    last_file = batch_files[-1]
    path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    is_before_range = (path == first_file.path) & (
        row_index < row_range.start - (first_file.end - first_file.rows)
    )
    is_after_range = (path == last_file.path) & (
        row_index >= row_range.stop - (last_file.end - last_file.rows)
    )
    return source_df.where(
        path.isin([file.path for file in batch_files])
        & ~is_before_range
        & ~is_after_range
    )
