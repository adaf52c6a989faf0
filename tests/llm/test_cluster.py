"""Tests for cluster execution: plan scalability, task retries, and executors without the package installed."""

import re
import runpy
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark import Broadcast, TaskContext, cloudpickle

from tests.support import assert_same_rows, get_dataset_path, get_physical_plan
from tillhouse.llm import queries

DATASET_NAME = "sf0.001"
# Matches row-at-a-time Python UDFs, Cartesian and nested loop joins, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"BatchEvalPython|CartesianProduct|BroadcastNestedLoopJoin|Window (.*\n){1,2}.*SinglePartition"
)
UNPICKLE_WITHOUT_PACKAGE_SCRIPT = """
import pickle, sys
sys.modules["tillhouse"] = None
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)
"""


@pytest.mark.parametrize("query", queries.QUERIES)
def test_results_are_unchanged_by_repartitioning_and_task_retries(
    spark, strained, tmp_path, monkeypatch, written_plans, query
):
    original_read = queries.read_table
    failure_marker = str(tmp_path / "failed")

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            Path(failure_marker).touch()
            raise OSError("made up for the test: the executor is lost")

    def read_with_injected_failures(*args):
        df = original_read(*args).repartition(3)
        return df.mapInArrow(fail_first_attempt, df.schema)

    # The language model sums counts in single precision, so its scores vary slightly with partitioning.
    inexact_columns = (
        ["score", "perplexity"] if query is queries.language_model_scores else []
    )
    expected = (
        query(spark, get_dataset_path(DATASET_NAME)).drop(*inexact_columns).collect()
    )
    monkeypatch.setattr(queries, "read_table", read_with_injected_failures)
    result_df = query(strained, get_dataset_path(DATASET_NAME)).drop(*inexact_columns)
    assert_same_rows(result_df.collect(), expected)
    assert Path(failure_marker).exists()
    assert not any(
        map(
            UNSCALABLE_PLAN_PATTERN.search,
            [*written_plans, get_physical_plan(result_df)],
        )
    )


@pytest.mark.parametrize("query", [queries.document_fingerprints, queries.source_mix])
def test_fingerprinting_and_mixing_run_no_python_on_executors(
    spark, written_plans, query
):
    result_df = query(spark, get_dataset_path(DATASET_NAME))
    assert not re.search(
        "Python|Pandas|Arrow|RDD",
        "".join([*written_plans, get_physical_plan(result_df)]),
    )


def test_tasks_deserialize_without_package_installed(spark, monkeypatch):
    tasks, dumps = [], cloudpickle.dumps
    monkeypatch.setattr(
        cloudpickle,
        "dumps",
        lambda task, *protocol: tasks.append(task) or dumps(task, *protocol),
    )
    for query in queries.QUERIES:
        query(spark, get_dataset_path(DATASET_NAME))
    # Spark broadcasts large tasks and then pickles the Broadcast handle as well, so skip those handles.
    pickled_tasks = [dumps(task) for task in tasks if not isinstance(task, Broadcast)]
    assert len(pickled_tasks) > len(queries.QUERIES)
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        input=dumps(pickled_tasks),
        check=True,
    )


def test_cli_runs_job(spark, tmp_path, monkeypatch):
    output_path = str(tmp_path / "neighbours")
    monkeypatch.setattr(
        sys,
        "argv",
        [
            "",
            "nearest_embeddings",
            get_dataset_path(DATASET_NAME),
            "--k",
            "2",
            "--save-to",
            output_path,
        ],
    )
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("tillhouse.llm", run_name="__main__")
    assert {row.rank for row in spark.read.parquet(output_path).collect()} == {1, 2}
