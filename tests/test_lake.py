"""Tests for lake job output, including reruns, interruptions and failures. Malformed lines are synthetic test data."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_definition,
    collect_by_key,
    connect_duckdb,
    build_landing_tables,
    get_physical_plan,
    get_file_mtimes,
    values,
    write_dataset,
)
from tillhouse.errors import JobFailedError
from tillhouse.jobs import JOBS
from tillhouse.model import MEMBERS, SALES
from tillhouse.plans.lake import ingest, marts, merges
from tillhouse.plans.lake.refresh import lake_refresh_end_to_end
from tillhouse.plans.quality.gates import quarantine_sales
from tillhouse.session import create_report_df
from tillhouse.sources.commits import AppendTable, KeyedTable
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.lake import Lake


def sale_line(sale_id, day="2025-01-01", quantity=1, channel="app"):
    return f"{sale_id},,1,1,{day},10:00,{quantity},100.00,0,cash,{channel}"


def article_line(article_id, price, is_active=1):
    return f"{article_id},,,1,1,1,1,{price},,,{is_active},2020-01-01 00:00:00"


@pytest.mark.parametrize(
    "job",
    [
        "bronze_ingest",
        "silver_sales_from_csv",
        "sales_star_mart",
        "upsert_delivered_sales",
        "article_price_history",
        "append_late_sales_by_month",
        "quarantine_sales",
        "restate_gold_sales",
    ],
)
def test_job_is_idempotent(spark, awkward_dir, lake_dir, job):
    JOBS[job](spark, awkward_dir, lake_dir=lake_dir)
    assert_matches_definition(
        JOBS[job](spark, awkward_dir, lake_dir=lake_dir), job, awkward_dir
    )


@pytest.mark.parametrize("table", ["sale_transactions", "articles"])
def test_every_landing_line_is_in_silver_or_quarantine(
    spark, awkward_dir, lake_dir, table
):
    silver_df = ingest.silver_table_from_csv(
        spark, awkward_dir, table=table, lake_dir=lake_dir
    )
    rejected = (
        Lake(spark, lake_dir).table("quarantine", f"delivered_{table}").read().collect()
    )
    query = "SELECT file_id, line_no, line_text FROM landing_lines JOIN landing_files USING (file_id)"
    lines = connect_duckdb(awkward_dir).sql(
        f"{query} WHERE target_table = '{table}' AND line_no > 1 AND line_text <> ''"
    )
    assert len(rejected) + sum(values(silver_df, "versions")) == len(lines.fetchall())
    assert {(row.file_id, row.line_no, row.line_text) for row in rejected} < set(
        lines.fetchall()
    )
    assert rejected and all(row.reason for row in rejected)


def test_quarantine_lists_all_failed_rules_and_preserves_columns(
    spark, tmp_path, lake_dir
):
    sales = [
        {"sold_at": "23:59", "unit_price": 10_000},
        {"quantity": 0, "member_id": 5, "sold_at": ""},
    ]
    data_dir = write_dataset(
        tmp_path, sale_transactions=sales, stores=[{}], articles=[{}]
    )
    quarantine_sales(spark, data_dir, lake_dir=lake_dir)
    table = Lake(spark, lake_dir).table("checked", SALES.name, "destination")
    valid, invalid = sorted(Dataset(spark, data_dir).raw(SALES).collect())
    assert table.folder("clean").read().collect() == [(*valid, [])]
    assert table.folder("quarantine").read().collect() == [
        (*invalid, ["bad_quantity", "bad_time", "unknown_member"])
    ]


def test_mart_rerun_overwrites_only_selected_months(spark, tmp_path, lake_dir):
    initial = [
        {"sold_on": "2024-01-31"},
        {"sold_on": "2024-02-01"},
        {"sold_on": "2024-03-01"},
    ]
    corrected = [
        {"sold_on": "2024-02-01", "quantity": 3, "discount_pct": 10},
        {"sold_on": "2024-04-01"},
    ]
    returns = [
        {"returned_on": "2024-02-29", "refund_amount": 20, "status": status}
        for status in (None, "rejected")
    ]
    marts.gold_store_month_mart(
        spark,
        write_dataset(tmp_path / "first", sale_transactions=initial),
        lake_dir=lake_dir,
    )
    rerun_dir = write_dataset(
        tmp_path / "second", sale_transactions=corrected, sale_returns=returns
    )
    df = marts.gold_store_month_mart(
        spark, rerun_dir, lake_dir=lake_dir, months=[date(2024, 2, 9), date(2024, 3, 1)]
    )
    monthly_totals = collect_by_key(df, "month_start", "units", "net_revenue")
    assert monthly_totals == {date(2024, 1, 1): (1, 100), date(2024, 2, 1): (3, 250)}


@pytest.mark.parametrize(
    ("mart", "day"),
    [(marts.sales_star_mart, "sold_on"), (marts.gold_store_month_mart, "month_start")],
)
def test_sale_moved_to_another_month_is_not_duplicated_in_mart(
    spark, tmp_path, lake_dir, mart, day
):
    mart(
        spark,
        write_dataset(tmp_path, sale_transactions=[{"sold_on": "2124-03-01"}]),
        lake_dir=lake_dir,
    )
    rerun_df = mart(
        spark,
        write_dataset(tmp_path, sale_transactions=[{"sold_on": "2024-03-01"}]),
        lake_dir=lake_dir,
    )
    assert values(rerun_df, day) == [date(2024, 3, 1)]


def test_upsert_keeps_latest_delivery_when_applied_out_of_order(
    spark, tmp_path, lake_dir
):
    existing = [{"channel": "store"}, {"channel": "store"}]
    earlier = (
        SALES.name,
        [sale_line(1, quantity=2), sale_line(3, quantity=2), "cut,line"],
    )
    later = (
        SALES.name,
        [sale_line(1, quantity=3, channel="NA"), sale_line(3, quantity=3)],
    )
    for name, tables in {
        "later": build_landing_tables((SALES.name, []), later),
        "earlier": build_landing_tables(earlier),
    }.items():
        data_dir = write_dataset(tmp_path / name, sale_transactions=existing, **tables)
        sales_df = merges.upsert_delivered_sales(spark, data_dir, lake_dir=lake_dir)
    assert collect_by_key(sales_df, "sale_id", "quantity", "channel", "row_origin") == {
        1: (3, None, "updated"),
        2: (1, "store", "kept"),
        3: (3, "app", "inserted"),
    }
    assert values(
        Lake(spark, lake_dir).table("quarantine", "sales_lines").read(), "line_text"
    ) == ["cut,line"]


def test_last_purchase_upsert_is_idempotent_and_preserves_other_columns(
    spark, tmp_path, lake_dir
):
    members = [
        {"gender": "F", "last_purchase_on": day}
        for day in ("2024-01-01", "2024-09-09", "2124-01-01")
    ]
    sales = [
        {"member_id": member, "sold_on": "2024-05-05"} for member in (1, 2, 4, None)
    ]
    data_dir = write_dataset(tmp_path, members=members, sale_transactions=sales)
    first_df, rerun_df = (
        merges.upsert_member_last_purchase(spark, data_dir, lake_dir=lake_dir)
        for _ in range(2)
    )
    assert collect_by_key(first_df, "member_id", "row_action") == {
        1: "updated",
        2: "unchanged",
        3: "updated",
        4: "inserted",
    }
    assert set(values(rerun_df, "row_action")) == {"unchanged"}
    members_df = KeyedTable(
        spark, f"{lake_dir}/silver/current_members", MEMBERS.schema, keys=["member_id"]
    ).read()
    assert collect_by_key(members_df, "member_id", "gender", "last_purchase_on") == {
        1: ("F", date(2024, 5, 5)),
        2: ("F", date(2024, 9, 9)),
        3: ("F", None),
        4: (None, date(2024, 5, 5)),
    }


def test_reverting_to_earlier_price_creates_new_version(spark, tmp_path):
    deliveries = [
        [article_line(1, 100)],
        [article_line(1, 999), article_line(1, 120)],
        [article_line(1, 100)],
    ]
    data_dir = write_dataset(
        tmp_path,
        articles=[{}],
        **build_landing_tables(*[("articles", lines) for lines in deliveries]),
    )
    v2_valid_from = datetime(2025, 1, 2)
    v3_valid_from = datetime(2025, 1, 3)
    assert sorted(merges.article_price_history(spark, data_dir).collect()) == [
        (1, 1, 100, 1, None, v2_valid_from, False),
        (1, 2, 120, 1, v2_valid_from, v3_valid_from, False),
        (1, 3, 100, 1, v3_valid_from, None, True),
    ]


def test_late_sales_only_append_files_to_their_month_partition(
    spark, tmp_path, lake_dir
):
    existing = [{"sold_on": "2024-11-30"}, {"sold_on": "2024-12-01"}]
    lines = [
        sale_line(1, "2024-10-01"),
        sale_line(3, "2024-12-30"),
        sale_line(4, "2024-12-31"),
    ]
    merges.append_late_sales_by_month(
        spark,
        write_dataset(tmp_path / "a", sale_transactions=existing),
        lake_dir=lake_dir,
    )
    mtimes_before = get_file_mtimes(lake_dir)
    late_dir = write_dataset(
        tmp_path / "b", **build_landing_tables((SALES.name, lines))
    )
    summary_df = merges.append_late_sales_by_month(spark, late_dir, lake_dir=lake_dir)
    assert sorted(summary_df.collect()) == [
        (date(2024, 11, 1), 1, 1, 0, 0),
        (date(2024, 12, 1), 3, 3, 2, 1),
    ]
    mtimes_after = get_file_mtimes(lake_dir)
    assert mtimes_before.items() < mtimes_after.items()
    assert all(
        "sale_month=2024-12-01" in path
        for path in mtimes_after.keys() - mtimes_before.keys()
    )


def test_refresh_deduplicates_sales_once_for_downstream_jobs(
    strained, awkward_dir, lake_dir, written_plans
):
    lake_refresh_end_to_end(strained, awkward_dir, lake_dir=lake_dir)
    assert sum("min(sold_at" in plan for plan in written_plans) == 1
    for zone in ("merged", "silver"):
        assert Path(
            lake_dir, zone, f"{SALES.name}.parquet", "month_start=2024-12-01"
        ).is_dir()
    orders_df = JOBS["replenishment_list"](strained, f"{lake_dir}/merged")
    assert "sale_id" not in get_physical_plan(orders_df)
    assert_matches_definition(orders_df, "replenishment_list", awkward_dir)


def test_refresh_rejects_own_silver_zone_as_source(spark, lake_dir):
    with pytest.raises(JobFailedError, match="raw"):
        lake_refresh_end_to_end(spark, f"{lake_dir}/silver", lake_dir=lake_dir)


def test_keyed_table_upserts_compacts_and_ignores_replayed_commits(spark, lake_dir):
    table = KeyedTable(spark, lake_dir, "key int, version int", keys=["key"], fan_in=2)
    expected = {}
    for version in range(7):
        changes = {version: version, version // 2: version}
        table.commit(create_report_df(spark, changes.items(), table.schema))
        expected |= changes
    table.commit(create_report_df(spark, [(0, -1)], table.schema), number=6)
    assert collect_by_key(table.read(), "key", "version") == expected
    assert collect_by_key(table.read(before=2), "key", "version") == {0: 1, 1: 1}
    active_folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(active_folders) == 3
    assert not active_folders & {
        Path(folder).name for folder in table.superseded_folders()
    }


def test_folders_needed_to_replay_last_commit_are_not_superseded(spark, lake_dir):
    table = AppendTable(spark, lake_dir, "id bigint", fan_in=2)
    superseded_counts = []
    for _ in range(3):
        table.commit(spark.range(1))
        superseded_counts.append(len(table.superseded_folders()))
    assert superseded_counts == [0, 0, 2]


def test_failed_commit_leaves_table_unchanged(spark, lake_dir):
    table = AppendTable(spark, lake_dir, "id bigint")
    table.commit(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.commit(
            spark.range(10, 20).where(
                F.assert_true(F.col("id") < 19, "stopped").isNull()
            )
        )
    assert sorted(values(table.read(), "id")) == [0, 1, 2]
    table.commit(spark.range(3, 5))
    assert sorted(values(table.read(), "id")) == [0, 1, 2, 3, 4]
