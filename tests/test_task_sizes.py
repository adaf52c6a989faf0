"""Task count scales with row count so that task size stays bounded, and results don't depend on the task count."""

import re

import pytest

from tests.support import assert_same_rows, write_dataset
from tillhouse.jobs import JOBS
from tillhouse.session import ROWS_PER_TASK_SETTING

ROWS, ROWS_PER_TASK = 240, 20
TASKS = ROWS // ROWS_PER_TASK


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    days = [f"2024-{i % 12 + 1:02d}-{i % 28 + 1:02d}" for i in range(ROWS)]
    sales = [
        {"member_id": i % 20 + 1, "article_id": i % 29 + 1, "sold_on": day}
        for i, day in enumerate(days)
    ]
    snapshots = [
        {"article_id": i % 29 + 1, "snapshot_on": day} for i, day in enumerate(days)
    ]
    dimensions = {
        "members": [{}] * 20,
        "articles": [{}] * 28,
        "stores": [{}],
        "providers": [{}],
    }
    return write_dataset(
        tmp_path_factory.mktemp("even"),
        sale_transactions=sales,
        stock_snapshots=snapshots,
        **dimensions,
    )


@pytest.fixture
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_TASK_SETTING, ROWS_PER_TASK)
    return session


def get_shuffle_partition_counts(plans, *keys):
    """Return the partition counts of shuffles on exactly these keys that AQE cannot coalesce."""
    keys_pattern = "".join(rf"{key}#\d+L?, " for key in keys)
    return set(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({keys_pattern}(\d+)\), REPARTITION_BY_NUM",
                "".join(plans),
            ),
        )
    )


def test_purchase_and_vote_aggregations_use_bounded_partitions(
    spark, small_tasks, data_dir, written_plans
):
    recommendations = JOBS["article_recommendations"](small_tasks, data_dir).collect()
    purchase_partitions, vote_partitions = sorted(
        get_shuffle_partition_counts(written_plans, "member_id", "_salt")
    )
    assert purchase_partitions == TASKS and vote_partitions > 3 * TASKS
    assert (
        min(get_shuffle_partition_counts(written_plans, "article_id", "other")) > TASKS
    )
    assert_same_rows(
        recommendations, JOBS["article_recommendations"](spark, data_dir).collect()
    )


def test_weekly_demand_is_shuffled_by_article_before_expanding_forecast_origins(
    small_tasks, data_dir, written_plans
):
    JOBS["demand_forecast"](small_tasks, data_dir)
    assert get_shuffle_partition_counts(written_plans, "article_id", "week") == {TASKS}
    assert min(get_shuffle_partition_counts(written_plans, "article_id")) > TASKS
    assert not re.search(r"hashpartitioning\([^)]*origin", "".join(written_plans))


def test_stock_histories_use_bounded_partitions(small_tasks, data_dir, written_plans):
    JOBS["stockout_risk"](small_tasks, data_dir)
    assert get_shuffle_partition_counts(written_plans, "sale_id", "sold_on") == {TASKS}
    assert get_shuffle_partition_counts(
        written_plans, "article_id", "store_id", "day"
    ) == {2 * TASKS}
    assert get_shuffle_partition_counts(written_plans, "article_id", "store_id") == {
        2 * TASKS
    }
    assert get_shuffle_partition_counts(
        written_plans, "article_id", "store_id", "snapshot_on"
    ) == {TASKS}


def test_clean_and_quarantined_sales_use_concurrent_writers_to_avoid_sort(
    small_tasks, data_dir
):
    destination_counts = (
        JOBS["quarantine_sales"](small_tasks, data_dir)
        .groupBy("destination")
        .count()
        .collect()
    )
    assert dict(destination_counts) == {"clean": ROWS - 8, "quarantine": 8}
    assert int(small_tasks.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > len(
        destination_counts
    )


def test_sampling_counts_sales_in_bounded_partitions(
    small_tasks, data_dir, written_plans, tmp_path
):
    report_df = JOBS["sample_consistent_dataset"](small_tasks, data_dir)
    assert get_shuffle_partition_counts(written_plans, "sale_id") == {TASKS}
    report_df.write.parquet(str(tmp_path / "report"))
    assert (
        get_shuffle_partition_counts(written_plans[-1:], "sale_id")
        == get_shuffle_partition_counts(written_plans[-1:], "snapshot_id")
        == {TASKS}
    )
