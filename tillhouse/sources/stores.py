"""The interface for load targets, and the Parquet implementation used when no database is configured."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.text import quoted
from tillhouse.session import create_report_df
from tillhouse.sources import folders
from tillhouse.sources.database import Database
from tillhouse.sources.lake import Lake, LakeTable


class TableStore(Protocol):
    # Commit size of a restartable load, which bounds the work lost to an interruption.
    rows_per_commit: int

    def exists(self, name: str) -> bool: ...

    def count(self, name: str) -> int: ...

    def read(self, name: str, schema: StructType) -> DataFrame: ...

    def replace(
        self,
        name: str,
        df: DataFrame,
        row_count: int,
        batch_size: int,
        types: Mapping[str, str] | None = None,
    ) -> None:
        """Drop the table, recreate it with nullable columns and load the `row_count` rows of `df`."""

    def resume_load(self, name: str, source: DataFrame, load_id: str) -> set[int]:
        """Return the batch ids committed for this load. If the table holds a different load, truncate it first."""

    def commit_batch(
        self, name: str, load_id: str, batch_id: int, df: DataFrame, row_count: int
    ) -> None:
        """Commit a batch atomically."""


def get_target_store(lake: Lake) -> TableStore:
    """Return the database configured in the environment, falling back to the lake's `warehouse` zone."""
    return Database.from_environment(lake.spark) or ParquetStore(
        lake.spark, lake.zone("warehouse")
    )


@dataclass(frozen=True)
class ParquetStore:
    """A table store that writes each table to `<folder>/<name>.parquet`."""

    spark: SparkSession
    folder: str
    rows_per_commit: int = 500_000_000

    def exists(self, name: str) -> bool:
        return folders.exists(self.spark, self._path(name))

    def count(self, name: str) -> int:
        return self.read(name, StructType()).count()

    def read(self, name: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(self._path(name))
            .select(*map(quoted, schema.names))
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        row_count: int,
        batch_size: int,
        types: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite the table in parallel in a single commit. Insert batch size and SQL types don't apply to files."""
        LakeTable(self.spark, self._path(name)).replace(df)

    def resume_load(self, name: str, source: DataFrame, load_id: str) -> set[int]:
        committed_dirs = folders.list_completed_subfolders(
            self.spark, f"{self._path(name)}/load={load_id}"
        )
        if not committed_dirs and self.exists(name):
            empty_df = create_report_df(
                self.spark, [], StructType(list(source.schema)).add("load", "string")
            )
            LakeTable(self.spark, self._path(name), ["load"]).replace(empty_df)
        return {int(batch_dir.removeprefix("batch=")) for batch_dir in committed_dirs}

    def commit_batch(
        self, name: str, load_id: str, batch_id: int, df: DataFrame, row_count: int
    ) -> None:
        LakeTable(
            self.spark, f"{self._path(name)}/load={load_id}/batch={batch_id}"
        ).replace(df)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
