"""Tests for CLI options, output and exit codes. The malformed line is synthetic test data."""

from pathlib import Path

import pytest

from tests.support import connect_duckdb, build_landing_tables, write_dataset
from tillhouse.cli import build_parser, main
from tillhouse.jobs import JOBS
from tillhouse.model import TABLES

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_has_help_text_and_documentation(capsys):
    parser = build_parser()
    job_docs = Path(__file__).parents[1].joinpath("docs", "jobs.md").read_text("utf-8")
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        summary = job.__doc__.splitlines()[0]
        assert summary in capsys.readouterr().out
        assert f"### {name}\n\n{summary}" in job_docs


def test_load_fails_when_a_table_fails(tmp_path):
    assert (
        main(
            [
                "load_csv_to_database",
                write_dataset(tmp_path, **build_landing_tables(("stores", ['1,"cut']))),
            ]
        )
        == 1
    )


def test_reconciliation_fails_when_a_file_is_missing(tmp_path):
    tables = build_landing_tables(("stores", ["1"]))
    assert (
        main(["reconcile_deliveries", write_dataset(tmp_path / "whole", **tables)]) == 0
    )
    assert (
        main(
            [
                "reconcile_deliveries",
                write_dataset(tmp_path / "lost", **tables | {"landing_lines": []}),
            ]
        )
        == 1
    )


def test_result_can_be_saved_and_used_as_quality_gate(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "ranges")
    assert (
        main(
            [
                "range_check",
                awkward_dir,
                "--save-to",
                output_path,
                "--fail-if",
                "failure_rate > 0.01",
            ]
        )
        == 1
    )
    assert spark.read.parquet(output_path).count() == 12


def test_database_job_reports_missing_jdbc_url(caplog):
    assert main(["extract_table", "--table", "stores"]) == 1
    assert "TILLHOUSE_JDBC_URL" in caplog.text


@pytest.mark.parametrize(
    "option", ["--table=receipts", "--duplicate-rate=2", "--null-rate=-1"]
)
def test_invalid_option_values_exit_with_code_2(empty_dir, option):
    assert main(["inject_duplicates_and_nulls", empty_dir, option]) == 2


@pytest.mark.parametrize(
    "arguments",
    [["rfm_scores"], ["rfm_scores", "data", "--end", "soon"], ["no_such_job"]],
)
def test_invalid_arguments_exit_with_code_2(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
