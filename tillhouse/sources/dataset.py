"""Access to a dataset: a directory with one Parquet file or subdirectory per table, named `<table>.parquet`."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model import Table
from tillhouse.operators.dedupe import deduplicate_by_id, merge_duplicates
from tillhouse.sources import folders

MERGED_MARKER = "_MERGED"


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return folders.exists(self.spark, self.path(table))

    def raw(self, table: Table) -> DataFrame:
        """Read all stored rows, including duplicates. Partition columns outside the table's schema are dropped."""
        return (
            self.spark.read.schema(table.schema)
            .parquet(self.path(table))
            .select(*table.columns)
        )

    def merged(self, table: Table, only: DataFrame | None = None) -> DataFrame:
        """Return one row per id, optionally filtered to the ids in `only`. Spark prunes unused columns from the merge.

        Tables marked as merged, such as those in the merged and silver zones, are read as is. On a very large
        lake, deduplication therefore runs once during the refresh rather than in every job.
        """
        df = self.raw(table)
        is_merged = self.is_merged(table)
        if only is not None:
            # When few ids are requested, Spark pushes this semi join below the deduplication shuffle.
            requested_ids = only.select(table.id).distinct()
            return (df if is_merged else merge_duplicates(df, table.id)).join(
                requested_ids, table.id, "left_semi"
            )
        return (
            df
            if is_merged
            else deduplicate_by_id(
                df, table.id, lambda duplicates: merge_duplicates(duplicates, table.id)
            )
        )

    def merged_between(self, table: Table, start: date, end: date) -> DataFrame:
        """Return deduplicated rows in an inclusive date range. The date filter is pushed down at any table size."""
        df = self.raw(table)
        date_filter = F.col(table.date_column).between(start, end)
        if self.is_merged(table):
            return df.where(date_filter)
        return deduplicate_by_id(
            df,
            table.id,
            lambda duplicates: merge_duplicates(duplicates, table.id),
            where=date_filter,
        )

    def is_merged(self, table: Table) -> bool:
        return table.unique_id or folders.exists(
            self.spark, f"{self.path(table)}/{MERGED_MARKER}"
        )

    def mark_merged(self, table: Table) -> None:
        """Mark the stored table as deduplicated by id. Overwriting the table also removes the marker file."""
        folders.touch(self.spark, f"{self.path(table)}/{MERGED_MARKER}")

    def ids(self, table: Table) -> DataFrame:
        """Return the table's distinct ids."""
        return self.merged(table).select(table.id)

    def stream(self, table: Table, max_files: int) -> DataFrame:
        """Read the table as a file stream, with at most `max_files` files per micro-batch."""
        reader = self.spark.readStream.schema(table.schema).option(
            "maxFilesPerTrigger", max_files
        )
        # By default, Spark skips files more than a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        # Streaming a single file requires a glob pattern, while partition discovery requires a plain path.
        is_folder = folders.is_folder(self.spark, self.path(table))
        path = (
            self.path(table) if is_folder else f"{self.folder}/{{{table.name}.parquet}}"
        )
        return reader.parquet(path).select(*table.columns)
