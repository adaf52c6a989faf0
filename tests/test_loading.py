"""Tests for exports, loads, restarts and extracts. Malformed lines are synthetic test data."""

import csv
import itertools
import logging
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    append_table_file,
    build_arrow_table,
    assert_same_rows,
    collect_by_key,
    values,
    write_dataset,
)
from tillhouse.errors import JobFailedError
from tillhouse.model import ARTICLES, PROVIDERS, RETURNS, SALES, TABLES
from tillhouse.plans.loading.batches import (
    insert_batch_plan,
    load_in_batches,
    load_table,
)
from tillhouse.plans.loading.columns import create_table_statement, normalize_nulls
from tillhouse.plans.loading.counts import (
    get_expected_row_counts,
    verify_copy,
    verify_table_counts,
)
from tillhouse.plans.loading.csv_load import load_csv_folder, load_csv_to_database
from tillhouse.plans.loading.export import export_csv_and_parquet
from tillhouse.session import create_report_df
from tillhouse.sources import files
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.lake import Lake
from tillhouse.sources.stores import ParquetStore, get_target_store


@pytest.fixture(scope="module")
def exported_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("export"))
    export_csv_and_parquet(spark, awkward_dir, output_dir=output_dir)
    return output_dir


@pytest.mark.parametrize("file_format", files.FORMATS)
def test_export_round_trip_preserves_all_values(
    spark, awkward_dir, exported_dir, file_format
):
    for table in TABLES:
        exported_df = files.read_export(
            spark, exported_dir, table.name, file_format, table.schema
        )
        assert_same_rows(
            exported_df.collect(), Dataset(spark, awkward_dir).raw(table).collect()
        )


def test_exported_csv_is_readable_by_standard_parser(spark, awkward_dir, exported_dir):
    (path,) = Path(exported_dir, "articles.csv").glob("part-*")
    with path.open(encoding="utf-8", newline="") as file:
        descriptions = [record["description"] for record in csv.DictReader(file)]
    source_descriptions = values(
        Dataset(spark, awkward_dir).raw(ARTICLES), "description"
    )
    assert descriptions == [description or "" for description in source_descriptions]


def test_export_refuses_to_overwrite_source(spark, empty_dir):
    with pytest.raises(JobFailedError):
        export_csv_and_parquet(spark, empty_dir, output_dir=empty_dir)


def test_checksums_match_for_identical_copy(spark, awkward_dir, exported_dir):
    assert set(
        values(
            verify_copy(spark, awkward_dir, copy_dir=exported_dir, copy_format="csv"),
            "status",
        )
    ) == {"OK"}


def test_checksums_flag_changed_months_even_when_row_counts_match(spark, tmp_path):
    def make_sale(sale_id, month, **overrides):
        return {"sale_id": sale_id, "sold_on": date(2024, month, 9), **overrides}

    source = [
        make_sale(1, 1),
        make_sale(2, 1),
        make_sale(3, 2, channel="app"),
        make_sale(4, 3),
        make_sale(5, 3),
        make_sale(6, 4),
    ]
    copy = [
        make_sale(2, 1),
        make_sale(1, 1),
        make_sale(3, 2, payment_type="app"),
        make_sale(4, 3),
        make_sale(4, 3),
    ]
    report = verify_copy(
        spark,
        write_dataset(tmp_path / "source", sale_transactions=source),
        copy_dir=write_dataset(tmp_path / "copy", sale_transactions=copy),
    )
    by_month = {row.month_start.month: row[2:] for row in report.collect()}
    assert by_month == {
        1: (2, 2, "OK"),
        2: (1, 1, "ERROR"),
        3: (2, 2, "ERROR"),
        4: (1, 0, "ERROR"),
    }


def test_null_normalization_is_idempotent(spark):
    rows = [("NA", float("nan"), 1), ("na", float("inf"), 2), (None, None, None)]
    normalized_df = normalize_nulls(
        create_report_df(spark, rows, "text string, real double, whole int")
    )
    assert normalized_df.collect() == [
        (None, None, 1, 2),
        ("na", float("inf"), 2, 0),
        (None, None, None, 0),
    ]
    assert normalize_nulls(normalized_df).collect() == [
        (*row[:3], 0) for row in normalized_df.collect()
    ]


def test_create_table_statement_handles_arbitrary_schema(spark):
    df = create_report_df(
        spark,
        [(True, None, "x" * 30, None)],
        "`a]b` boolean, at timestamp, `5%` string, blank string",
    )
    assert create_table_statement(df, "t").first().ddl == (
        "CREATE TABLE dbo.[t] "
        "([a]]b] BIT NULL, [at] DATETIME2(0) NULL, [5%] NVARCHAR(60) NULL, [blank] NVARCHAR(255) NULL)"
    )


def test_restart_reloads_uncommitted_batch_without_duplicates(
    spark, tmp_path, lake_dir
):
    dataset = Dataset(spark, write_dataset(tmp_path, sale_transactions=[{}] * 9))
    target = get_target_store(Lake(spark, lake_dir))
    load_in_batches(dataset, SALES, target, batch_rows=3, max_batches=2)
    (success_marker,) = Path(lake_dir).rglob("batch=2/_SUCCESS")
    success_marker.unlink()
    load_in_batches(dataset, SALES, target, batch_rows=3)
    assert sorted(
        values(target.read(SALES.name, dataset.raw(SALES).schema), "sale_id")
    ) == list(range(1, 10))


def test_load_refuses_to_truncate_source(spark, tmp_path):
    warehouse_dir = write_dataset(tmp_path / "warehouse", stores=[{}])
    with pytest.raises(JobFailedError):
        load_table(spark, warehouse_dir, table="stores", lake_dir=str(tmp_path))


def test_batches_use_target_commit_size_and_span_files(spark, tmp_path, lake_dir):
    for ids in (range(1, 6), [6], range(7, 10)):
        append_table_file(
            tmp_path,
            SALES,
            build_arrow_table(SALES, [{"sale_id": sale_id} for sale_id in ids]),
        )
    load_in_batches(
        Dataset(spark, str(tmp_path)),
        SALES,
        ParquetStore(spark, lake_dir, rows_per_commit=4),
    )
    batches = collect_by_key(
        spark.read.parquet(f"{lake_dir}/{SALES.name}.parquet"), "sale_id", "batch"
    )
    assert batches == dict(enumerate([1, 1, 1, 1, 2, 2, 2, 2, 3], 1))
    assert Dataset(spark, lake_dir).raw(SALES).columns == list(SALES.columns)


def test_batch_plan_splits_duplicate_ids_across_batches(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        sale_transactions=[
            {"sale_id": sale_id} for sale_id in (9, 5, 5, 5, 5, 5, -1, 2**62)
        ],
    )
    expected = [
        (1, -1, 5, 3, 3, 37.5),
        (2, 5, 5, 3, 6, 75.0),
        (3, 9, 2**62, 2, 8, 100.0),
    ]
    assert (
        sorted(insert_batch_plan(spark, data_dir, batch_rows=3).collect()) == expected
    )


def test_expected_row_counts_include_injected_duplicates():
    assert list(get_expected_row_counts().values()) == [
        800,
        150,
        5_005,
        50_000,
        1_001_000,
        750_000,
        50_000,
    ]
