"""Shared SparkSession and dataset fixtures."""

import uuid
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.awkward import write_edge_case_dataset
from tests.support import ALL_TABLES, get_physical_plan, write_dataset
from tillhouse.operators.skew import MIN_HOT_ROWS_SETTING
from tillhouse.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Start a local session with one task retry, to mimic a cluster, and machine-independent partitioning."""
    temp_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        "-XX:ReservedCodeCacheSize=512m",
        "-XX:+UseParallelGC",
        f"-Dderby.system.home={temp_dir}",
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(java_options),
        "spark.log.level": "FATAL",
    }
    session = start_session("local[*, 2]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table code paths: auto-broadcast is off and every frequent key is a hot key."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(MIN_HOT_ROWS_SETTING, "2")
    # Results must also be independent of the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def partitioned_dir(awkward_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case dataset round-robin into partition directories so that duplicates span partitions."""
    output_dir = tmp_path_factory.mktemp("partitioned")
    for table in ALL_TABLES:
        arrow_table = pq.read_table(f"{awkward_dir}/{table.name}.parquet")
        sharded_table = arrow_table.append_column(
            "shard", [[i % 3 for i in range(len(arrow_table))]]
        )
        pq.write_to_dataset(
            sharded_table, output_dir / f"{table.name}.parquet", ["shard"]
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(tmp_path_factory.mktemp("lake"))


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of each DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
