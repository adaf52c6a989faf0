"""Data lake of Parquet tables, organized into zones (bronze, merged, silver, quarantine, gold, audit) under one root."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.session import get_shuffle_partitions
from tillhouse.sources import folders

log = logging.getLogger(__name__)

# A task writing fewer partitions than this session setting keeps one file open for each. Otherwise it sorts its rows.
MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_FILE_WRITERS = 8


class WriteDistribution(Enum):
    """How rows are shuffled before a partitioned write, to avoid every task writing a small file to every partition."""

    BY_SIZE = "into as many tasks as their size calls for"
    WHOLE = "into one task, for small aggregates"
    NOT = "not at all, where there are only a few folders"


@dataclass(frozen=True)
class LakeTable:
    """A Parquet table partitioned by the columns in `partition_by`."""

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    gather: WriteDistribution = WriteDistribution.BY_SIZE

    def exists(self) -> bool:
        """Return whether a write has completed. Partial output from an interrupted first write doesn't count."""
        return folders.exists(self.spark, f"{self.path}/_SUCCESS")

    def folder(self, value: object) -> "LakeTable":
        """Return one partition of the first partition column as a standalone table. `value` is not path-escaped."""
        partition_column, *remaining_columns = self.partition_by
        return LakeTable(
            self.spark,
            f"{self.path}/{partition_column}={value}",
            remaining_columns,
            self.gather,
        )

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table. `schema` is required to read an empty partitioned table."""
        if schema is None:
            return self.spark.read.parquet(self.path)
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        df = self.spark.read.schema(struct_type).parquet(self.path)
        return df.select(*struct_type.names) if self.partition_by else df

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with `df` and return the stored table."""
        self._writer(df).option("partitionOverwriteMode", "static").parquet(
            self.path, mode="overwrite"
        )
        return self.read(df.schema)

    def replace_partitions(self, df: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in `df` and return the whole table."""
        if not folders.exists(self.spark, self.path):
            return self.replace(df)
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )
        return self.read(df.schema)

    def replace_folders(self, df: DataFrame, values: Collection) -> DataFrame:
        """Overwrite the partitions in `values`, truncating any absent from `df`, and return the whole table.

        `df` is evaluated twice.
        """
        column = self.partition_by[0]
        filtered_df = df.where(F.col(column).isin(*values))
        self.replace_partitions(filtered_df)
        self.empty_folders(
            set(values)
            - {row[0] for row in filtered_df.select(column).distinct().collect()},
            like=df,
        )
        return self.read(df.schema)

    def empty_folders(self, values: Collection, like: DataFrame) -> None:
        """Truncate the partitions in `values`. `like` provides the table's schema."""
        for partition in map(self.folder, values):
            if folders.exists(self.spark, partition.path):
                partition.replace(like.drop(self.partition_by[0]).limit(0))

    def append(self, df: DataFrame) -> DataFrame:
        self._writer(df).parquet(self.path, mode="append")
        return self.read(df.schema)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append the rows whose keys aren't stored yet, and return the whole table.

        Existing files are not modified. A rerun, including after an interruption, adds only the missing rows.
        """
        if folders.exists(self.spark, self.path):
            existing_keys = self.read(df.schema).select(*keys)
            df = df.join(existing_keys, list(keys), "left_anti").select(*df.columns)
        return self.append(df)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.partition_by and self.gather is WriteDistribution.WHOLE:
            df = df.repartition(get_shuffle_partitions(self.spark), *self.partition_by)
        elif self.partition_by and self.gather is WriteDistribution.BY_SIZE:
            df = df.hint("rebalance", *self.partition_by)
        elif self.partition_by and self.spark.conf.get(MAX_FILE_WRITERS_SETTING) == "0":
            # Leave this enabled for the session: a concurrent write would fail if it were disabled after planning.
            self.spark.conf.set(MAX_FILE_WRITERS_SETTING, MAX_FILE_WRITERS)
        # Some clusters disable the _SUCCESS marker, which is needed to detect completed writes.
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        return writer.partitionBy(*self.partition_by)


@dataclass(frozen=True)
class Lake:
    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Lake":
        """Return the lake at `root`, or a new one in the session's shared scratch directory."""
        lake = cls(
            spark, root.rstrip("/") if root else folders.new_scratch_path(spark, "lake")
        )
        log.info("The lake is at %s", lake.root)
        return lake

    def zone(self, zone: str) -> str:
        """Return a zone's directory. It uses the dataset layout, so jobs can take it as their input."""
        return f"{self.root}/{zone}"

    def path(self, zone: str, name: str) -> str:
        return f"{self.zone(zone)}/{name}"

    def table(
        self,
        zone: str,
        name: str,
        *partition_by: str,
        gather: WriteDistribution = WriteDistribution.BY_SIZE,
    ) -> LakeTable:
        return LakeTable(
            self.spark, f"{self.path(zone, name)}.parquet", partition_by, gather
        )
