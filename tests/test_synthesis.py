"""Tests for synthetic table generation and anomaly injection."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_proportion_close,
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    values,
    write_dataset,
)
from tillhouse import model
from tillhouse.errors import JobFailedError
from tillhouse.model import SALES, TABLES
from tillhouse.operators import anomalies
from tillhouse.plans.quality.checks import (
    barcode_check,
    domain_check,
    orphan_check,
    range_check,
)
from tillhouse.plans.quality.duplicates import duplicate_audit
from tillhouse.plans.synthesis import injection
from tillhouse.plans.synthesis.datasets import (
    synthesize_retail_dataset,
    synthesize_sale_rows,
    synthesize_table,
)
from tillhouse.plans.synthesis.tables import GenerationConfig, generate_table
from tillhouse.sources.dataset import Dataset

ROW_COUNTS = {
    "providers": 999,
    "stores": 20,
    "articles": 3_000,
    "members": 300,
    "sale_transactions": 20_500,
    "stock_snapshots": 5_000,
    "sale_returns": 0,
}
REPLICATION_FACTORS = {"articles": 3, "sale_transactions": 20}

# Expected (min, max) for columns whose full range of values appears in 100,000 rows.
BOUNDS = {
    "providers": {"lead_days": (1, 29), "quality_score": (3.0, 4.99)},
    "stores": {"city_id": (1, 5), "country_id": (1, 1), "floor_m2": (500, 4_999)},
    "articles": {
        "category_l1": (1, 6),
        "category_l2": (1, 3),
        "category_l3": (1, 5),
        "provider_id": (1, 800),
        "weight_kg": (0.1, 99.99),
    },
    "members": {
        "registered_on": (date(2023, 1, 1), date(2024, 12, 30)),
        "city_id": (1, 5),
    },
    "sale_transactions": {
        "store_id": (1, 150),
        "sold_on": (date(2023, 1, 1), date(2024, 12, 30)),
        "sold_at": ("00:00", "23:59"),
        "quantity": (1, 99),
    },
    "stock_snapshots": {
        "article_id": (1, 5_000),
        "on_hand": (0, 499),
        "in_transit": (0, 199),
        "reserved": (0, 99),
        "min_level": (10, 49),
        "max_level": (200, 999),
    },
    "sale_returns": {
        "quantity": (1, 19),
        "returned_on": (date(2023, 1, 1), date(2024, 12, 30)),
    },
}
ACTIVE_SHARES = {"providers": 0.9, "stores": 0.95, "articles": 0.95, "members": 0.9}


@pytest.fixture(scope="module")
def synthetic(spark, tmp_path_factory):
    """Generate a dataset, overwriting a larger one, and return its directory and report."""
    output_dir = str(tmp_path_factory.mktemp("synthetic"))
    synthesize_retail_dataset(
        spark,
        output_dir=output_dir,
        volumes=ROW_COUNTS | {"sale_returns": 50},
        spoiled_tables=(),
    )
    report_df = synthesize_retail_dataset(
        spark, output_dir=output_dir, volumes=ROW_COUNTS
    )
    return output_dir, {row.table_name: row for row in report_df.collect()}


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_generated_table_matches_declared_schema_ranges_and_distributions(spark, table):
    row_count = 100_000
    generated_df = synthesize_table(spark, table=table.name, rows=row_count)
    assert dict(generated_df.dtypes) == table.columns
    assert "Exchange" not in get_physical_plan(generated_df)

    columns = generated_df.toArrow().to_pydict()
    assert columns[table.id] == list(range(1, row_count + 1))
    assert not any(None in column for column in columns.values())
    assert {
        name: (min(columns[name]), max(columns[name])) for name in BOUNDS[table.name]
    } == BOUNDS[table.name]
    for name, labels in table.labels.items():
        counts = Counter(columns[name])
        assert set(counts) == set(labels)
        for count in counts.values():
            assert_proportion_close(count, row_count, 1 / len(labels))
    if table.name in ACTIVE_SHARES:
        assert_proportion_close(
            sum(columns["is_active"]), row_count, ACTIVE_SHARES[table.name]
        )


def test_stores_open_daily_and_articles_are_created_hourly(spark):
    opened_on = values(synthesize_table(spark, table="stores", rows=2), "opened_on")
    created_at = values(
        synthesize_table(spark, table="articles", rows=26), "created_at"
    )
    assert opened_on == [date(2015, 1, 1), date(2015, 1, 2)]
    assert (created_at[0], created_at[-1]) == (
        datetime(2020, 1, 1),
        datetime(2020, 1, 2, 1),
    )


def test_generated_rows_depend_on_seed_but_not_partitioning(spark, monkeypatch):
    baseline_rows = generate_table(spark, SALES, GenerationConfig(ROW_COUNTS)).collect()
    monkeypatch.setattr("tillhouse.plans.synthesis.tables.MAX_ROWS_PER_TASK", 1_250)
    partitioned_df = generate_table(spark, SALES, GenerationConfig(ROW_COUNTS))
    assert len(set(values(partitioned_df, F.spark_partition_id()))) == 17
    assert partitioned_df.collect() == baseline_rows
    assert not set(
        generate_table(spark, SALES, GenerationConfig(ROW_COUNTS, seed=7)).collect()
    ) & set(baseline_rows)


def test_generated_sales_are_sized_by_distinct_source_ids(spark, tmp_path):
    sales = [{"sale_id": i // 2 * 1_000} for i in range(4_000)]
    articles = [{"article_id": 50}, {"article_id": 50}, {}]
    rows = synthesize_sale_rows(
        spark, write_dataset(tmp_path, sale_transactions=sales, articles=articles)
    ).collect()
    assert [row.sale_id for row in rows] == list(range(1, 2_001))
    assert {(row.member_id, row.store_id, row.article_id) for row in rows} == {
        (1, 1, 1),
        (1, 1, 2),
    }
    assert all(100 <= row.unit_price < 10_000 for row in rows)
    assert {row.discount_pct for row in rows} == set(map(Decimal, model.DISCOUNT_STEPS))


def test_report_counts_match_written_data(synthetic):
    data_dir, report = synthetic
    for table in TABLES:
        base_count = ROW_COUNTS[table.name]
        row = report[table.name]
        total_count = base_count + REPLICATION_FACTORS.get(table.name, 0)
        assert row[1:6] == (
            total_count,
            total_count,
            base_count,
            1 if base_count else None,
            base_count or None,
        )
        assert connect_duckdb(data_dir).sql(
            f"SELECT count(*) FROM {table.name}"
        ).fetchall() == [(total_count,)]
        null_rate = model.NULL_RATE if table in model.DIRTY_TABLES else 0
        assert_proportion_close(
            row.null_cells, total_count * len(table.text_columns), null_rate
        )


def test_quality_checks_detect_only_injected_anomalies(spark, synthetic):
    data_dir, _ = synthetic
    audit = duplicate_audit(spark, data_dir).collect()
    assert Counter(row.table_name for row in audit) == REPLICATION_FACTORS
    assert {row.duplicate_kind for row in audit} == {"exact", "nulls_only"}
    assert set(values(barcode_check(spark, data_dir), "verdict")) == {
        "valid",
        "missing",
    }
    assert set(values(orphan_check(spark, data_dir), "orphan_rows")) == {0}
    assert set(
        values(range_check(spark, data_dir), F.expr("below_count + above_count"))
    ) == {0}
    assert domain_check(spark, data_dir).isEmpty()


def test_quality_checks_detect_outliers_and_orphans_at_injected_rates(spark, tmp_path):
    data_dir = str(tmp_path)
    row_count = ROW_COUNTS[SALES.name]
    options = {
        "formats": ["parquet"],
        "spoiled_tables": [SALES.name],
        "duplicate_rate": 0.0,
    }
    synthesize_retail_dataset(
        spark,
        output_dir=data_dir,
        volumes=ROW_COUNTS,
        out_of_range_rate=0.02,
        broken_reference_rate=0.05,
        **options,
    )
    for relation in orphan_check(spark, data_dir).collect():
        assert_proportion_close(
            relation.orphan_rows,
            row_count,
            0.05 if relation.child_table == SALES.name else 0,
        )
    for rule in range_check(spark, data_dir).collect():
        has_outliers = rule.table_name == SALES.name and rule.column_name in (
            "quantity",
            "sold_on",
        )
        assert_proportion_close(
            rule.above_count, row_count, 0.02 if has_outliers else 0
        )


def test_synthesis_refuses_to_overwrite_source_tables(spark, empty_dir):
    with pytest.raises(JobFailedError):
        synthesize_retail_dataset(spark, empty_dir, output_dir=f"file://{empty_dir}/")


@pytest.mark.parametrize(
    ("rows", "rate", "copies"), [(999, 0.001, 0), (1_000, 0.001, 1), (100, 0.29, 29)]
)
def test_duplicate_count_rounds_down_without_float_error(rows, rate, copies):
    assert anomalies.get_duplicate_count(rows, rate) == copies


def test_duplicates_are_sampled_without_replacement_from_non_unique_rows(
    spark, awkward_dir
):
    source_counts = Counter(Dataset(spark, awkward_dir).raw(SALES).collect())
    dirty_rows = injection.inject_duplicates_and_nulls(
        spark, awkward_dir, duplicate_rate=0.5, null_rate=0.0
    ).collect()
    originals, duplicates = (
        Counter(row[:-1] for row in dirty_rows if row.is_copy == flag)
        for flag in (False, True)
    )
    assert originals == source_counts
    assert duplicates <= source_counts
    assert duplicates.total() == source_counts.total() // 2


def test_null_injection_is_independent_for_identical_rows_and_limited_to_text_columns(
    spark, tmp_path
):
    sale = {
        "sale_id": 1,
        "member_id": 1,
        "sold_at": "10:00",
        "payment_type": "cash",
        "channel": "",
    }
    dirty_df = injection.inject_duplicates_and_nulls(
        spark, write_dataset(tmp_path, sale_transactions=[sale] * 10_000)
    )
    arrow_table = dirty_df.toArrow()
    assert len(arrow_table) == 10_010
    for name in SALES.columns:
        assert_proportion_close(
            arrow_table[name].null_count,
            10_010,
            model.NULL_RATE if name in SALES.text_columns else 0,
        )


def test_anomaly_injection_is_independent_of_row_order_and_partitioning(
    spark, awkward_dir
):
    sales_df = Dataset(spark, awkward_dir).raw(SALES)
    shuffled_df = sales_df.repartition(17).sortWithinPartitions(F.desc("sold_on"))
    assert_same_rows(
        *(
            anomalies.spoil(df, "sale_id", 0.1, 0.2, 42, "sales").collect()
            for df in (sales_df, shuffled_df)
        )
    )


def test_out_of_range_values_and_dates_are_injected_independently(spark, tmp_path):
    row_count = 20_000
    int_max = 2**31 - 1
    data_dir = write_dataset(
        tmp_path,
        stock_snapshots=[{"on_hand": int_max, "snapshot_on": "2000-02-29"}] * row_count,
    )
    counts = Counter(
        row[3:]
        for row in injection.inject_out_of_range(spark, data_dir, rate=0.2).collect()
    )
    expected_proportions = {
        (date(2000, 2, 29), int_max, False, False): 0.64,
        (date(2000, 2, 29), int_max * 1_000, True, False): 0.16,
        (date(2100, 2, 28), int_max, False, True): 0.16,
        (date(2100, 2, 28), int_max * 1_000, True, True): 0.04,
    }
    assert set(counts) == set(expected_proportions)
    for outcome, proportion in expected_proportions.items():
        assert_proportion_close(counts[outcome], row_count, proportion)


@pytest.mark.parametrize("article_ids", [[], [1, 1, 2**20, 2**21 + 5, -3, 2**63 - 1]])
def test_broken_references_match_no_parent_key(spark, tmp_path, article_ids):
    row_count = 20_000
    articles = [{"article_id": article_id} for article_id in article_ids]
    data_dir = write_dataset(
        tmp_path, stock_snapshots=[{"article_id": 1}] * row_count, articles=articles
    )
    rows = injection.inject_broken_references(spark, data_dir).collect()
    assert len(rows) == row_count
    assert_proportion_close(
        sum(row.is_broken for row in rows), row_count, model.BROKEN_REFERENCE_RATE
    )
    assert all(
        (
            row.article_id not in (None, 1, *article_ids)
            if row.is_broken
            else row.article_id == 1
        )
        for row in rows
    )


def test_article_timestamps_stay_hourly_at_large_row_counts(spark):
    articles_df = generate_table(
        spark, model.ARTICLES, GenerationConfig({**ROW_COUNTS, "articles": 8_760_001})
    )
    assert values(articles_df.where("article_id = 8760001"), "created_at") == [
        datetime(3019, 5, 4)
    ]
