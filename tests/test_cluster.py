"""Tests for cluster behavior: scans, shuffles, scratch storage and task retries."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    collect_by_key,
    get_dataset_path,
    get_physical_plan,
    write_dataset,
)
from tillhouse.jobs import JOBS
from tillhouse.model import SALES
from tillhouse.plans.sales.totals import store_sales_calendar
from tillhouse.plans.stock.positions import latest_stock, stock_status
from tillhouse.plans.stock.supply import replenishment_list
from tillhouse.sources import folders
from tillhouse.sources.dataset import Dataset


@pytest.fixture
def session(spark, tmp_path):
    """Return a session with its own checkpoint directory and untruncated plan metadata."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    new_session.conf.set("spark.checkpoint.dir", str(tmp_path / "shared"))
    return new_session


def test_row_level_jobs_do_not_shuffle(session, awkward_dir):
    assert "Exchange" not in get_physical_plan(stock_status(session, awkward_dir))


def test_latest_stock_shuffles_once_after_filter_pushdown_and_partial_aggregation(
    session, awkward_dir
):
    plan = get_physical_plan(latest_stock(session, awkward_dir))
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan
    assert "LessThanOrEqual(snapshot_on,2024-12-31)" in plan


def test_unused_columns_are_pruned_before_deduplication(session, awkward_dir):
    schemas = re.findall(
        r"ReadSchema: struct<(sale_id.*)>",
        get_physical_plan(replenishment_list(session, awkward_dir)),
    )
    assert schemas == [
        "sale_id:bigint,store_id:bigint,article_id:bigint,sold_on:date,quantity:int"
    ]


def test_merged_sales_skip_deduplication_and_push_down_filters(session, tmp_path):
    dataset = Dataset(
        session, write_dataset(tmp_path / "silver", sale_transactions=[{}], stores=[{}])
    )
    dataset.mark_merged(SALES)
    plan = get_physical_plan(store_sales_calendar(session, dataset.folder))
    assert "sale_id" not in plan
    assert "GreaterThanOrEqual(sold_on,2023-01-01)" in plan


@pytest.mark.parametrize(
    "job", ["merge_duplicate_sales", "drop_exact_duplicates", "safety_stock_levels"]
)
def test_large_table_merges_only_duplicate_ids(session, job):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    data_dir = get_dataset_path("sf0.001")
    result_df = JOBS[job](session, data_dir)
    assert re.search("BroadcastHashJoin .*LeftAnti", get_physical_plan(result_df))
    assert_matches_definition(result_df, job, data_dir)


def test_date_range_is_pushed_down_on_large_tables_and_out_of_range_duplicates_are_merged(
    session, tmp_path
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (1, "2124-12-01"),
        (1, "2024-12-01"),
        (2, "2024-12-01"),
        (2, "2024-01-01"),
        (3, "2024-12-31"),
    ]
    sales = [
        {"sale_id": sale_id, "sold_on": day, "quantity": units}
        for units, (sale_id, day) in enumerate(rows, 1)
    ]
    dataset = Dataset(session, write_dataset(tmp_path, sale_transactions=sales))
    recent_df = dataset.merged_between(SALES, date(2024, 10, 3), date(2024, 12, 31))
    assert collect_by_key(recent_df, "sale_id", "quantity") == {1: 1, 3: 5}
    plan = get_physical_plan(replenishment_list(session, dataset.folder))
    pushed_filters = re.findall(
        r"PushedFilters: (.*), ReadSchema: struct<sale_id", plan
    )
    assert pushed_filters and all(
        "sold_on,2024-10-03" in filters for filters in pushed_filters
    )


def test_duplicate_injection_materializes_small_fraction_of_large_table(
    session, tmp_path
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    dirty_df = JOBS["inject_duplicates_and_nulls"](session, get_dataset_path("sf0.01"))
    materialized_count = sum(
        session.read.parquet(str(folder)).count()
        for folder in (tmp_path / "shared").iterdir()
    )
    assert materialized_count < 0.05 * dirty_df.count()


def test_injected_duplicates_are_independent_of_deduplication_strategy(spark, session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    data_dir = get_dataset_path("sf0.001")
    assert_same_rows(
        *(
            JOBS["inject_duplicates_and_nulls"](s, data_dir).collect()
            for s in (spark, session)
        )
    )


def test_scratch_scope_removes_only_its_own_tables_from_checkpoint_dir(
    session, tmp_path
):
    checkpoint_dir = tmp_path / "shared"
    outer_df = folders.materialize(session.range(3))
    paths_before = list(checkpoint_dir.iterdir())
    with folders.scratch_scope(session):
        folders.materialize(outer_df)
        assert len(list(checkpoint_dir.iterdir())) == 2
    assert list(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_materialize_steps_retains_only_final_result(session, tmp_path):
    result_df = folders.materialize_steps(
        session, lambda: folders.materialize(session.range(3)).distinct()
    )
    assert len(list((tmp_path / "shared").iterdir())) == 1 and result_df.count() == 3
    assert session.conf.get(folders.SHUFFLE_CLEANUP_SETTING) == "false"


def test_materialize_raises_on_cluster_without_checkpoint_dir(session, monkeypatch):
    session.conf.set("spark.checkpoint.dir", "")
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.materialize(session.range(1))


@pytest.mark.parametrize(
    "job", ["rfm_scores", "stockout_runs", "upsert_delivered_sales", "bronze_ingest"]
)
def test_results_are_correct_when_every_read_task_fails_once(
    strained, awkward_dir, tmp_path, monkeypatch, job
):
    read_raw = Dataset.raw
    failure_marker = str(tmp_path / "failed")

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            Path(failure_marker).touch()
            raise OSError("made up for the test: the executor is lost")

    monkeypatch.setattr(
        Dataset,
        "raw",
        lambda self, table: read_raw(self, table).mapInArrow(
            fail_first_attempt, table.schema
        ),
    )
    assert_matches_definition(JOBS[job](strained, awkward_dir), job, awkward_dir)
    assert Path(failure_marker).exists()
