"""Check that every job with an exact result matches its reference SQL definition and has a scalable plan."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import assert_matches_definition, get_dataset_path, get_physical_plan
from tillhouse.definitions import list_defined_jobs
from tillhouse.jobs import JOBS

CASES = ("given", "awkward", "strained", "partitioned", "empty")
# Matches row-at-a-time Python UDFs, Cartesian and nested loop joins, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"BatchEvalPython|CartesianProduct|BroadcastNestedLoopJoin|Window .*\n.*SinglePartition"
)


def assert_scalable(df: DataFrame) -> None:
    assert not UNSCALABLE_PLAN_PATTERN.search(
        re.sub(r".*\bSort \[.*\n", "", get_physical_plan(df))
    )


@pytest.fixture(scope="module", autouse=True)
def written_plans_are_checked() -> Iterator[None]:
    """Check Parquet write plans when auto-broadcast is disabled to simulate large tables.

    A job that materializes its result returns only a scan, which hides the plan that produced it.
    """
    write_parquet = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        if (
            writer._df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
            == "-1"
        ):
            assert_scalable(writer._df)
        write_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def comparisons(
    request, spark, strained, awkward_dir, partitioned_dir, empty_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""
    setups = {
        "given": (spark, get_dataset_path("sf0.001")),
        "awkward": (spark, awkward_dir),
        "strained": (strained, awkward_dir),
        "partitioned": (spark, partitioned_dir),
        "empty": (spark, empty_dir),
    }

    def compare(job: str, case: str) -> None:
        session, data_dir = setups[case]
        result_df = JOBS[job](session, data_dir)
        assert_scalable(result_df)
        assert_matches_definition(
            result_df, job, awkward_dir if case == "partitioned" else data_dir
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (params["job"], params["case"]): pool.submit(compare, **params)
            for params in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("job", list_defined_jobs())
def test_job_matches_sql_definition(comparisons, job, case):
    comparisons[job, case].result()
