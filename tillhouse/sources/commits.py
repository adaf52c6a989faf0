"""Parquet tables versioned by numbered commits, for merges and streaming writes.

Each commit is a directory that becomes visible only once Spark writes its `_SUCCESS` marker. An interrupted write
leaves the table unchanged, and replaying a commit number is idempotent. Every `fan_in` directories at the same level
are compacted into one, so write amplification is logarithmic. Superseded directories are retained for in-flight
readers. Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.operators.dedupe import deduplicate_by_id, get_latest_per_key
from tillhouse.operators.frames import union_all
from tillhouse.session import is_broadcastable, create_report_df
from tillhouse.sources import folders
from tillhouse.sources.lake import LakeTable


class CommitRange(NamedTuple):
    """The inclusive range of commits stored in one directory."""

    first: int
    last: int


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. Each commit is partitioned by the `partition_by` columns."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    fan_in: int = 8
    _written: set[CommitRange] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def next_commit(self) -> int:
        return (
            max((commit_range.last for commit_range in self._spans()), default=-1) + 1
        )

    def commit(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Write `df` as commit `number` (default: the next) unless it exists, and return that commit's stored rows."""
        number = self.next_commit() if number is None else number
        current_range = CommitRange(number, number)
        if current_range not in self._spans():
            self._write(current_range, df.to(self._empty().schema))
        compaction_size = 1
        while (number + 1) % (compaction_size * self.fan_in) == 0:
            compaction_size *= self.fan_in
        if compaction_size > 1:
            self._rewrite_as_one(
                [
                    r
                    for r in self._live_spans(number + 1)
                    if r.first > number - compaction_size
                ]
            )
        return self._read([current_range])

    def compact(self) -> DataFrame:
        """Compact all commits into a single directory and return the table's contents."""
        self._rewrite_as_one(self._live_spans())
        return self.read()

    def remove_own_superseded(self) -> None:
        """Delete superseded directories written by this instance. The table versions that rely on them are lost."""
        for commit_range in self._written - set(self._live_spans()):
            folders.remove(self.spark, self._folder(commit_range).path)
            self._written.remove(commit_range)

    def stored_size(self) -> tuple[int, int]:
        """Return the row count and data file count across all directories, including superseded ones."""
        stored_df = self.spark.read.schema(self.schema).parquet(
            *[self._folder(r).path for r in self._spans()]
        )
        return stored_df.count(), len(stored_df.inputFiles())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version of the table, or the version preceding commit `before`."""
        return self._read(self._live_spans(before))

    def superseded_folders(self) -> list[str]:
        """List directories that retention can expire: those not needed by new readers or to replay the last commit."""
        last_commit = self.next_commit() - 1
        required_ranges = {
            *self._live_spans(),
            *self._live_spans(before=last_commit),
            CommitRange(last_commit, last_commit),
        }
        return [
            self._folder(commit_range).path
            for commit_range in self._spans()
            if commit_range not in required_ranges
        ]

    def _write(self, commit_range: CommitRange, df: DataFrame) -> None:
        self._folder(commit_range).replace(df)
        self._written.add(commit_range)

    def _rewrite_as_one(self, commit_ranges: Sequence[CommitRange]) -> None:
        if len(commit_ranges) > 1:
            self._write(
                CommitRange(commit_ranges[0].first, commit_ranges[-1].last),
                self._as_one(commit_ranges),
            )

    def _as_one(self, commit_ranges: Sequence[CommitRange]) -> DataFrame:
        return self._read(commit_ranges)

    def _settle(self, commit_dfs: Sequence[DataFrame]) -> DataFrame:
        return union_all(commit_dfs)

    def _read(self, commit_ranges: Sequence[CommitRange]) -> DataFrame:
        commit_dfs = [
            self._folder(commit_range).read(self.schema)
            for commit_range in commit_ranges
        ] or [self._empty()]
        return commit_dfs[0] if len(commit_dfs) == 1 else self._settle(commit_dfs)

    def _empty(self) -> DataFrame:
        return create_report_df(self.spark, [], self.schema)

    def _folder(self, commit_range: CommitRange) -> LakeTable:
        return LakeTable(
            self.spark,
            f"{self.path}/commits-{commit_range.first:09d}-{commit_range.last:09d}",
            self.partition_by,
        )

    def _spans(self) -> list[CommitRange]:
        return [
            CommitRange(*map(int, name.split("-")[1:]))
            for name in folders.list_completed_subfolders(self.spark, self.path)
        ]

    def _live_spans(self, before: int | None = None) -> list[CommitRange]:
        """Return the fewest ranges that cover each commit below `before` exactly once, oldest first."""
        live_ranges: list[CommitRange] = []
        for candidate in sorted(self._spans(), key=lambda r: (r.first, -r.last)):
            if (before is None or candidate.last < before) and (
                not live_ranges or candidate.first > live_ranges[-1].last
            ):
                live_ranges.append(candidate)
        return live_ranges


@dataclass(frozen=True, kw_only=True)
class KeyedTable(AppendTable):
    """A merge-on-read table with one row per non-null key. A commit upserts rows with unique keys, writing only those.

    Keys that appear in multiple commits are resolved at read time. The latest commit wins unless `combine` is
    provided to aggregate all rows for a key into one, for example by summing them.
    """

    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame] | None = None

    def _as_one(self, commit_ranges: Sequence[CommitRange]) -> DataFrame:
        # Large commits mostly insert new ids, so aggregate only the duplicate ids and copy the other rows unchanged.
        commit_dfs = [
            self._folder(commit_range).read(self.schema)
            for commit_range in commit_ranges
        ]
        key, *other_keys = self.keys
        has_single_int_key = not other_keys and isinstance(
            commit_dfs[0].schema[key].dataType, IntegralType
        )
        if (
            self.combine
            and has_single_int_key
            and not is_broadcastable(union_all(commit_dfs[1:]))
        ):
            return deduplicate_by_id(union_all(commit_dfs), key, self.combine).to(
                commit_dfs[0].schema
            )
        return self._settle(commit_dfs)

    def _settle(self, commit_dfs: Sequence[DataFrame]) -> DataFrame:
        # Merge only the changed keys. As long as there are few, the base (the oldest, largest input) isn't shuffled.
        base_df, *update_dfs = commit_dfs
        keys = list(self.keys)
        changed_keys = union_all(update_dfs).select(*keys)
        if self.combine:
            merged_df = self.combine(
                union_all([base_df.join(changed_keys, keys, "left_semi"), *update_dfs])
            )
        elif len(update_dfs) == 1:
            merged_df = update_dfs[0]
        else:
            versioned_df = union_all(
                df.withColumn("_version", F.lit(version))
                for version, df in enumerate(update_dfs)
            )
            merged_df = get_latest_per_key(versioned_df, keys, ["_version"]).drop(
                "_version"
            )
        return (
            base_df.join(changed_keys, keys, "left_anti")
            .unionByName(merged_df)
            .select(*base_df.columns)
        )
