"""Streaming jobs for stock snapshots, which may arrive out of order."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import available_units, days_between
from tillhouse.model import END_DATE, ARTICLE_STORE_KEYS, SNAPSHOTS
from tillhouse.operators.dedupe import get_latest_per_key
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import with_window_columns, lag_value
from tillhouse.operators.skew import HotKeys
from tillhouse.plans.stock.timeline import SNAPSHOT_ORDER
from tillhouse.session import run_concurrently
from tillhouse.sources.commits import AppendTable, KeyedTable
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.folders import materialize
from tillhouse.sources.lake import Lake
from tillhouse.streaming.runner import (
    MAX_FILES_PER_TRIGGER,
    MONTH_COLUMN,
    month_partition_filter,
    run_stream,
    with_month,
)

# Most article-store pairs have a snapshot at least this often. Longer gaps are stored in month partition 0.
SHORT_GAP_DAYS = 35
LONG_GAP_PARTITION = 0

_LEVEL_COLUMNS = (*SNAPSHOT_ORDER, "available")
_LEVEL_SCHEMA = "snapshot_id bigint, article_id bigint, store_id bigint, snapshot_on date, available bigint"
_GAP_SCHEMA = f"{_LEVEL_SCHEMA}, before struct<snapshot_on date, snapshot_id bigint, available bigint>, {MONTH_COLUMN} int"
_ALERT_SCHEMA = f"{_LEVEL_SCHEMA}, alert_type string"


def stream_current_stock(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    as_of: date = END_DATE,
    max_files: int = MAX_FILES_PER_TRIGGER,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain the latest snapshot for each article and store. Older snapshots that arrive late have no effect.

    Snapshots dated after `as_of` are quarantined, because they would mask every valid snapshot that follows.
    """
    lake = Lake.at(spark, lake_dir)
    stock_table = KeyedTable(
        spark,
        lake.path("silver", "current_stock"),
        SNAPSHOTS.schema,
        keys=ARTICLE_STORE_KEYS,
        combine=_get_latest_snapshots,
    )
    quarantine_table = AppendTable(
        spark, lake.path("quarantine", "future_snapshots"), SNAPSHOTS.schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_future = F.col("snapshot_on") > as_of
        outputs = [
            (quarantine_table, batch.where(is_future)),
            (stock_table, _get_latest_snapshots(batch.where(~is_future))),
        ]
        run_concurrently(
            spark, lambda output: output[0].commit(output[1], batch_id), outputs
        )

    run_stream(
        Dataset(spark, data_dir).stream(SNAPSHOTS, max_files),
        process_batch,
        stock_table,
        every_seconds,
    )
    state_expr = "CASE WHEN available <= 0 THEN 'out' WHEN available < min_level THEN 'low' ELSE 'ok' END AS stock_state"
    stock = stock_table.read().withColumn("available", available_units())
    return stock.selectExpr(
        *ARTICLE_STORE_KEYS,
        "snapshot_id",
        "snapshot_on",
        "in_transit",
        "available",
        state_expr,
    )


def stream_stockout_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
    every_seconds: int | None = None,
) -> DataFrame:
    """Emit an alert when an article goes out of stock in a store, and another when it is restocked.

    A late snapshot can add or retract the alert of the snapshot after it. A retracted alert has a null type.
    In-order snapshots need only the latest snapshot for their article and store. Late ones also read the
    relevant month partitions of the history.
    """
    lake = Lake.at(spark, lake_dir)
    latest_table = KeyedTable(
        spark,
        lake.path("state", "last_stock_levels"),
        _LEVEL_SCHEMA,
        keys=ARTICLE_STORE_KEYS,
        combine=_get_latest_snapshots,
    )
    gaps_table = AppendTable(
        spark, lake.path("state", "stock_level_gaps"), _GAP_SCHEMA, [MONTH_COLUMN]
    )
    alerts_table = KeyedTable(
        spark, lake.path("gold", "stock_alerts"), _ALERT_SCHEMA, keys=[SNAPSHOTS.id]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        levels = materialize(batch).withColumn("is_new", F.lit(True))
        latest_df = _get_latest_snapshots(levels)
        if batch_id > 0:
            adjacent_df = _find_adjacent_snapshots(
                levels,
                latest_table.read(before=batch_id),
                partial(gaps_table.read, before=batch_id),
            )
            levels = materialize(
                union_all([levels, adjacent_df.withColumn("is_new", F.lit(False))])
            )
        previous_snapshot = lag_value(F.struct(*_LEVEL_COLUMNS, "is_new"))
        lagged_df = with_window_columns(
            levels,
            HotKeys.find(levels, ARTICLE_STORE_KEYS),
            SNAPSHOT_ORDER,
            before=previous_snapshot,
        )
        changed_df = materialize(lagged_df.where("is_new OR before.is_new"))
        outputs = [
            (latest_table, latest_df),
            (gaps_table, _with_gap_partition(changed_df)),
            (alerts_table, _compute_alert_changes(changed_df)),
        ]
        run_concurrently(
            spark, lambda output: output[0].commit(output[1], batch_id), outputs
        )

    snapshots = Dataset(spark, data_dir).stream(SNAPSHOTS, max_files)
    run_stream(
        snapshots.select(
            *ARTICLE_STORE_KEYS, *SNAPSHOT_ORDER, available_units().alias("available")
        ),
        process_batch,
        alerts_table,
        every_seconds,
    )
    valid_alerts = alerts_table.read().where("alert_type IS NOT NULL")
    return valid_alerts.select(
        "snapshot_id", *ARTICLE_STORE_KEYS, "snapshot_on", "alert_type", "available"
    )


def _get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    return get_latest_per_key(snapshots, ARTICLE_STORE_KEYS, SNAPSHOT_ORDER)


def _find_adjacent_snapshots(
    new_df: DataFrame, latest_df: DataFrame, read_gaps: Callable[[], DataFrame]
) -> DataFrame:
    """Return a superset of the stored snapshots that immediately precede or follow each one in `new_df`.

    A gap is the interval between a snapshot and its predecessor (`before`). Every late snapshot falls in one.
    """
    latest_levels = latest_df.select(
        *ARTICLE_STORE_KEYS, F.struct(*_LEVEL_COLUMNS).alias("last")
    )
    joined_df = materialize(
        lookup(new_df, latest_levels, ARTICLE_STORE_KEYS, "snapshot_id", "inner")
    )
    adjacent_df = joined_df.select(*ARTICLE_STORE_KEYS, "last.*")
    late_df = joined_df.where(F.struct(*_LEVEL_COLUMNS) < F.col("last"))
    if not late_df.isEmpty():
        partition_filter = (
            F.col(MONTH_COLUMN) == LONG_GAP_PARTITION
        ) | month_partition_filter(late_df, "snapshot_on", days_after=SHORT_GAP_DAYS)
        gaps = lookup(
            read_gaps().where(partition_filter),
            late_df.select(*ARTICLE_STORE_KEYS).distinct(),
            ARTICLE_STORE_KEYS,
            "snapshot_id",
            "inner",
        )
        gap_endpoints = gaps.select(
            *ARTICLE_STORE_KEYS,
            F.inline(F.array_compact(F.array(F.struct(*_LEVEL_COLUMNS), "before"))),
        )
        adjacent_df = adjacent_df.unionByName(gap_endpoints)
    return adjacent_df.distinct()


def _with_gap_partition(changed_df: DataFrame) -> DataFrame:
    """Add the partition column for gaps. Short gaps are partitioned by their end month.

    Long gaps and the first snapshot of each article-store pair go to `LONG_GAP_PARTITION`.
    """
    is_short_gap = days_between("before.snapshot_on", "snapshot_on") <= SHORT_GAP_DAYS
    return with_month(changed_df, "snapshot_on").withColumns(
        {
            MONTH_COLUMN: F.when(is_short_gap, F.col(MONTH_COLUMN)).otherwise(
                LONG_GAP_PARTITION
            ),
            "before": F.col("before").dropFields("is_new"),
        }
    )


def _compute_alert_changes(changed_df: DataFrame) -> DataFrame:
    """Compute alerts for new snapshots, and recompute them for stored snapshots that directly follow a new one."""
    alert_type = F.when(
        F.expr("available <= 0 AND (before IS NULL OR before.available > 0)"), "out"
    ).when(F.expr("available > 0 AND before.available <= 0"), "restocked")
    return changed_df.withColumn("alert_type", alert_type).where(
        "alert_type IS NOT NULL OR NOT is_new"
    )
