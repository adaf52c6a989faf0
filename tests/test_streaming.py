"""Streaming results match their batch definition regardless of row order, batch boundaries, restarts and replays."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    append_table_file,
    build_arrow_table,
    collect_by_key,
    values,
    write_dataset,
)
from tillhouse.model import LANDING_LINES, RETURNS, SALES, SNAPSHOTS
from tillhouse.sources.commits import AppendTable
from tillhouse.sources.lake import Lake
from tillhouse.streaming.landing import file_quality_table, stream_landing_ingest
from tillhouse.streaming.returns import stream_return_matching
from tillhouse.streaming.stock import stream_current_stock, stream_stockout_alerts

STREAMED_TABLES = {
    "stream_landing_ingest": [LANDING_LINES],
    "stream_sales_dedupe": [SALES],
    "stream_store_daily_revenue": [SALES],
    "stream_member_rfm_totals": [SALES],
    "stream_current_stock": [SNAPSHOTS],
    "stream_stockout_alerts": [SNAPSHOTS],
    "stream_return_matching": [SALES, RETURNS],
}


def remove_last_commit(lake_dir: str) -> None:
    """Simulate a crash after a micro-batch was written but before it was committed to the checkpoint."""
    last_commit = max(Path(lake_dir).rglob("_progress/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_late_snapshots_add_and_retract_alerts(strained, tmp_path, lake_dir):
    def ingest_and_get_alerts(*snapshots):
        rows = [
            {"snapshot_id": day, "snapshot_on": date(2024, 1, day), "on_hand": units}
            for day, units in snapshots
        ]
        append_table_file(tmp_path, SNAPSHOTS, build_arrow_table(SNAPSHOTS, rows))
        return collect_by_key(
            stream_stockout_alerts(strained, str(tmp_path), lake_dir=lake_dir),
            "snapshot_id",
            "alert_type",
        )

    assert ingest_and_get_alerts((1, 5), (10, 0), (20, 0)) == {10: "out"}
    assert ingest_and_get_alerts((5, 0), (15, 9)) == {
        5: "out",
        15: "restocked",
        20: "out",
    }


def test_history_is_read_only_for_late_snapshots_and_pruned_by_month(
    spark, tmp_path, lake_dir
):
    def ingest_and_get_alerts(*days, units):
        rows = [
            {
                "snapshot_id": day,
                "snapshot_on": date(2024, *divmod(day, 100)),
                "on_hand": units,
            }
            for day in days
        ]
        append_table_file(tmp_path, SNAPSHOTS, build_arrow_table(SNAPSHOTS, rows))
        return collect_by_key(
            stream_stockout_alerts(spark, str(tmp_path), lake_dir=lake_dir),
            "snapshot_id",
            "alert_type",
        )

    ingest_and_get_alerts(101, 201, 301, 401, 501, 901, units=5)
    history = {
        file: file.read_bytes()
        for file in Path(lake_dir, "state", "stock_level_gaps").rglob("part-*")
    }
    for file in history:
        file.write_text("made up for the test: reading this would fail")
    assert ingest_and_get_alerts(1001, units=0) == {1001: "out"}

    for file, content in history.items():
        if file.parent.name not in ("month_no=202402", "month_no=202403"):
            file.write_bytes(content)
    alerts = ingest_and_get_alerts(415, 615, 915, units=0)
    assert alerts == {
        415: "out",
        501: "restocked",
        615: "out",
        901: "restocked",
        915: "out",
    }


def test_return_is_matched_to_late_arriving_sale(spark, tmp_path, lake_dir):
    returns = [
        {"sale_id": 7, "returned_on": day}
        for day in ("2024-01-30", "2024-01-31", "2024-03-01", "2024-03-02")
    ]
    data_dir = write_dataset(tmp_path, sale_returns=returns)
    assert set(
        values(
            stream_return_matching(spark, data_dir, lake_dir=lake_dir), "match_state"
        )
    ) == {"unmatched"}
    append_table_file(
        tmp_path,
        SALES,
        build_arrow_table(SALES, [{"sale_id": 7, "sold_on": "2024-01-31"}] * 2),
    )
    matches_df = stream_return_matching(spark, data_dir, lake_dir=lake_dir)
    assert collect_by_key(matches_df, "return_id", "days_after_sale") == {
        1: None,
        2: 0,
        3: 30,
        4: None,
    }


def test_future_dated_snapshot_is_quarantined_without_replacing_current_stock(
    spark, tmp_path, lake_dir
):
    data_dir = write_dataset(
        tmp_path,
        stock_snapshots=[{"snapshot_on": "2024-12-31"}, {"snapshot_on": "2025-01-01"}],
    )
    assert values(
        stream_current_stock(spark, data_dir, lake_dir=lake_dir), "snapshot_id"
    ) == [1]
    quarantine = AppendTable(
        spark, f"{lake_dir}/quarantine/future_snapshots", SNAPSHOTS.schema
    )
    assert values(quarantine.read(), "snapshot_id") == [2]


def test_running_stream_picks_up_new_files(spark, tmp_path, lake_dir):
    data_dir = write_dataset(tmp_path, stock_snapshots=[{}])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_current_stock, spark, data_dir, lake_dir=lake_dir, every_seconds=1
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_table_file(
                tmp_path, SNAPSHOTS, build_arrow_table(SNAPSHOTS, [{"snapshot_id": 2}])
            )
            # Wait twice: the first call may return after a file listing that started before the new file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert values(future.result(), "snapshot_id") == [2]


def test_incremental_quality_counts_match_bronze(spark, awkward_dir, lake_dir):
    columns = ("file_id", "data_lines", "bad_lines", "last_line_no")
    bronze_counts = collect_by_key(
        stream_landing_ingest(spark, awkward_dir, lake_dir=lake_dir), *columns
    )
    assert (
        collect_by_key(file_quality_table(Lake(spark, lake_dir)).read(), *columns)
        == bronze_counts
    )
