"""Tests for restatement, erasure, compaction and sampling, including crash recovery. Malformed lines are synthetic."""

from collections import Counter
from datetime import date
from pathlib import Path

import duckdb
import pytest

from tests.support import (
    append_table_file,
    build_arrow_table,
    assert_proportion_close,
    assert_same_rows,
    collect_by_key,
    get_dataset_path,
    build_landing_tables,
    get_file_mtimes,
    values,
    write_dataset,
)
from tillhouse.errors import JobFailedError
from tillhouse.model import MEMBERS, RETURNS, SALES, SNAPSHOTS, TABLES
from tillhouse.plans.lake.restatement import restate_gold_sales
from tillhouse.plans.members.erasure import ZONE, erase_lapsed_members
from tillhouse.plans.synthesis.subsets import (
    sample_consistent_dataset,
    verify_references,
)
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.lake import Lake, LakeTable
from tillhouse.streaming.compaction import publish_streamed_sales
from tillhouse.streaming.sales import streamed_sales_table, upsert_sales

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def interrupt_before_swap(path_fragment, job):
    """Run the job and fail it just before it replaces partitions of a table whose path contains `path_fragment`."""
    original_replace = LakeTable.replace_partitions

    def replace_or_fail(table, df):
        if path_fragment in table.path:
            raise OSError("made up for the test: the job is stopped")
        return original_replace(table, df)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="is stopped"
    ):
        patch.setattr(LakeTable, "replace_partitions", replace_or_fail)
        job()


def test_interrupted_restatement_moves_sale_once_and_preserves_other_partitions(
    spark, tmp_path, lake_dir
):
    lines = [
        "1,,1,1,2024-02-09,,9,100,0,,",
        "1,,1,1,2024-02-10,,2,100,10,,",
        "2,,1,1,2024-03-02,,1,100,0,,",
        "cut",
    ]
    data_dir = write_dataset(
        tmp_path,
        sale_transactions=[{}, {"sold_on": MARCH}],
        **build_landing_tables((SALES.name, lines)),
    )
    gold = Lake(spark, lake_dir).table("gold", "store_month_sales", "sale_month")
    interrupt_before_swap(
        "gold", lambda: restate_gold_sales(spark, data_dir, lake_dir=lake_dir)
    )
    march_mtimes = get_file_mtimes(gold.folder(MARCH).path)
    for _ in range(2):
        assert sorted(
            restate_gold_sales(spark, data_dir, lake_dir=lake_dir)
            .drop("run_month")
            .collect()
        ) == [
            (1, JANUARY, 0, 0, 0, -1, -1, -100),
            (1, FEBRUARY, 1, 2, 180, 1, 2, 180),
        ]
    assert collect_by_key(gold.read(), "sale_month", "revenue") == {
        FEBRUARY: 180,
        MARCH: 100,
    }
    assert march_mtimes and get_file_mtimes(gold.folder(MARCH).path) == march_mtimes
    assert values(
        Lake(spark, lake_dir).table("quarantine", "sales_lines").read(), "line_text"
    ) == ["cut"]


@pytest.mark.parametrize("stopped_at", ["landing_lines", "members"])
def test_interrupted_erasure_removes_member_from_all_files_on_restart(
    spark, tmp_path, lake_dir, stopped_at
):
    members = [
        {"member_id": 4711, "is_active": 0, "registered_on": MARCH},
        {"is_active": 0},
        {},
    ]
    sales = [{"member_id": 4711, "sold_on": "2023-12-31"}, {"member_id": 2}]
    landing_tables = build_landing_tables(
        ("members", ['"4711",cut', "2,kept"]), (SALES.name, ["9,4711,1"])
    )
    data_dir = write_dataset(
        tmp_path, members=members, sale_transactions=sales, **landing_tables
    )
    interrupt_before_swap(
        f"{ZONE}/{stopped_at}",
        lambda: erase_lapsed_members(spark, data_dir, lake_dir=lake_dir),
    )
    erase_lapsed_members(spark, data_dir, lake_dir=lake_dir)

    cells = (
        cell
        for file in get_file_mtimes(lake_dir)
        for row in spark.read.parquet(file).collect()
        for cell in row
    )
    assert not any(
        "4711" in str(cell) for cell in cells if isinstance(cell, (int, str))
    )
    retained = Dataset(spark, f"{lake_dir}/{ZONE}")
    assert collect_by_key(retained.raw(SALES), "sale_id", "member_id") == {
        1: None,
        2: 2,
    }
    assert sorted(values(retained.raw(MEMBERS), "member_id")) == [2, 3]
    mtimes_before = get_file_mtimes(retained.folder)
    assert set(
        values(erase_lapsed_members(spark, data_dir, lake_dir=lake_dir), "rows_erased")
    ) == {0}
    assert get_file_mtimes(retained.folder) == mtimes_before


def test_compaction_publishes_sales_exactly_once_and_stream_resumes(
    spark, tmp_path, lake_dir
):
    def publish(*batches):
        for rows in batches:
            append_table_file(tmp_path, SALES, build_arrow_table(SALES, rows))
        return publish_streamed_sales(
            spark, str(tmp_path), lake_dir=lake_dir, compact_every=2, max_files=1
        )

    def read_with_duckdb():
        file_glob = f"{lake_dir}/published/{SALES.name}.parquet/*/*.parquet"
        return duckdb.sql(
            f"SELECT sale_id, sale_month, source_rows FROM '{file_glob}' ORDER BY 1"
        ).fetchall()

    publish([{"sold_on": MARCH}, {"sold_on": JANUARY}], [{"sold_on": MARCH}])
    assert read_with_duckdb() == [(1, MARCH, 2), (2, JANUARY, 1)]
    silver_files = get_file_mtimes(f"{lake_dir}/silver/streamed_sales")
    assert Lake(spark, lake_dir).table("audit", "compactions").read().collect() == [
        (2, 3, 2, 2, len(silver_files))
    ]

    interrupt_before_swap(
        "published",
        lambda: publish([{"sold_on": FEBRUARY}], [{"sale_id": 3, "sold_on": FEBRUARY}]),
    )
    assert read_with_duckdb() == [(1, MARCH, 2), (2, JANUARY, 1)]
    january_mtimes = get_file_mtimes(
        next(Path(lake_dir, "published").rglob(f"*={JANUARY}"))
    )
    assert sorted(publish().collect()) == [
        (JANUARY, 1, 1, 1, 1, 1, 1),
        (FEBRUARY, 2, 2, 2, 2, 4, 1),
    ]
    assert read_with_duckdb() == [(1, FEBRUARY, 3), (2, JANUARY, 1), (3, FEBRUARY, 1)]
    assert january_mtimes.items() < get_file_mtimes(lake_dir).items()


def test_compacting_large_commits_reaggregates_only_duplicate_ids(
    spark, tmp_path, lake_dir, written_plans
):
    session = spark.newSession()
    table = streamed_sales_table(Lake(session, lake_dir))
    for batch_id, sale_ids in enumerate([range(500), range(499, 1000)]):
        rows = [{"sale_id": sale_id, "quantity": 5 - batch_id} for sale_id in sale_ids]
        append_table_file(
            tmp_path / str(batch_id), SALES, build_arrow_table(SALES, rows)
        )
        upsert_sales(
            table, Dataset(session, str(tmp_path / str(batch_id))).raw(SALES), batch_id
        )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    expected = {sale_id: (5 if sale_id < 499 else 4, 1) for sale_id in range(1000)} | {
        499: (4, 2)
    }
    assert (
        collect_by_key(table.compact(), "sale_id", "quantity", "source_rows")
        == expected
    )
    assert "_mask" in written_plans[-1] and "SortMergeJoin" not in written_plans[-1]


@pytest.mark.parametrize("source", ["given", "awkward_dir", "empty_dir"])
def test_sample_contains_exactly_the_sampled_and_related_rows(
    request, spark, tmp_path, source
):
    data_dir = (
        get_dataset_path("sf0.001")
        if source == "given"
        else request.getfixturevalue(source)
    )
    report = sample_consistent_dataset(
        spark, data_dir, output_dir=str(tmp_path), share=0.3
    ).collect()
    source_rows = {
        table: Dataset(spark, data_dir).raw(table).collect() for table in TABLES
    }
    id_counts = {
        table: Counter(row[0] for row in source_rows[table]) for table in TABLES
    }
    report_rows = {
        table: [row for row in report if row.table_name == table.name]
        for table in TABLES
    }
    sampled_ids = {
        table: {row.record_id for row in report_rows[table] if row.is_drawn}
        for table in TABLES
    }

    member_sale_ids = {
        row.sale_id for row in source_rows[SALES] if row.member_id in id_counts[MEMBERS]
    }
    sampled_pairs = {
        row[1:3]
        for row in source_rows[SNAPSHOTS]
        if row.snapshot_id in sampled_ids[SNAPSHOTS]
    }
    sampling_units = [
        (sampled_ids[MEMBERS], set(id_counts[MEMBERS])),
        (sampled_ids[SALES], set(id_counts[SALES]) - member_sale_ids),
        (
            sampled_ids[RETURNS],
            {
                row.return_id
                for row in source_rows[RETURNS]
                if row.sale_id not in id_counts[SALES]
            },
        ),
        (sampled_pairs, {row[1:3] for row in source_rows[SNAPSHOTS]}),
    ]
    for sampled, eligible in sampling_units:
        assert sampled <= eligible
        assert_proportion_close(len(sampled), len(eligible), 0.3)

    expected_ids = {table: set(ids) for table, ids in sampled_ids.items()}
    expected_ids[SNAPSHOTS] = {
        row.snapshot_id for row in source_rows[SNAPSHOTS] if row[1:3] in sampled_pairs
    }
    expected_ids[SALES] |= {
        row.sale_id
        for row in source_rows[SALES]
        if row.member_id in sampled_ids[MEMBERS]
    }
    expected_ids[RETURNS] |= {
        row.return_id
        for row in source_rows[RETURNS]
        if row.sale_id in expected_ids[SALES]
    }
    for table in reversed(TABLES):
        expected_rows = [
            row for row in source_rows[table] if row[0] in expected_ids[table]
        ]
        assert_same_rows(
            Dataset(spark, str(tmp_path)).raw(table).collect(), expected_rows
        )
        expected_counts = [
            (key, count, count * (key in expected_ids[table]))
            for key, count in id_counts[table].items()
        ]
        assert_same_rows(
            [(*row[1:3], row.kept_rows) for row in report_rows[table]], expected_counts
        )
        for foreign_key, parent in table.parents.items():
            expected_ids[parent] |= {row[foreign_key] for row in expected_rows}


def test_sample_is_independent_of_storage_layout(
    spark, strained, awkward_dir, partitioned_dir
):
    assert_same_rows(
        sample_consistent_dataset(spark, awkward_dir).collect(),
        sample_consistent_dataset(strained, partitioned_dir).collect(),
    )


def test_verify_references_detects_orphans_introduced_by_copy(spark, tmp_path):
    articles = [{}, {"provider_id": 9}]
    source = Dataset(
        spark, write_dataset(tmp_path / "source", providers=[{}], articles=articles)
    )
    verify_references(source, source)
    with pytest.raises(JobFailedError, match="providers"):
        verify_references(
            source, Dataset(spark, write_dataset(tmp_path / "copy", articles=articles))
        )
