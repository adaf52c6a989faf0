"""Hot key detection and salting to mitigate data skew."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted
from tillhouse.session import get_shuffle_partitions

SALT_COLUMN = "_salt"
# Keys with fewer rows than this session setting are cheap to process, regardless of their share of the data.
MIN_HOT_ROWS_SETTING = "spark.tillhouse.minHotKeyRows"
MIN_HOT_ROWS = 20_000
# Expected number of sampled rows for the smallest hot key. Determines the sampling fraction.
HOT_KEY_SAMPLE_HITS = 200
# Maximum size of a salt bucket, as a fraction of an average shuffle partition.
PIECE_SHARE = 0.25


@dataclass(frozen=True)
class HotKeys:
    """The values of `keys` that have more rows than an average shuffle partition.

    The number of hot keys is bounded by the partition count. They only affect how work is distributed:
    a job returns the same result regardless of which keys are treated as hot.
    """

    keys: Sequence[str]
    hashes_by_pieces: Mapping[int, Sequence[int]]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a sample of `df`. Only the key columns are read."""
        num_partitions = get_shuffle_partitions(df.sparkSession)
        min_rows = int(
            df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS))
        )
        fraction = min(1.0, HOT_KEY_SAMPLE_HITS / min_rows)
        sample_df = df.select(F.xxhash64(*keys).alias("key")).sample(fraction, seed=0)
        counts = dict(
            sample_df.rollup("key")
            .count()
            .orderBy(F.desc("count"))
            .limit(num_partitions + 1)
            .collect()
        )
        avg_partition_rows = counts.pop(None, 0) / num_partitions
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, count in counts.items():
            if count > avg_partition_rows and count >= min_rows * fraction:
                hashes_by_bucket_count[
                    2 ** math.ceil(math.log2(count / avg_partition_rows / PIECE_SHARE))
                ].append(key_hash)
        return cls(keys, dict(hashes_by_bucket_count))

    def __bool__(self) -> bool:
        return bool(self.hashes_by_pieces)

    def pieces(self) -> Column:
        """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
        hash_expr = f"xxhash64({', '.join(map(quoted, self.keys))})"
        bucket_counts = [
            F.when(
                F.expr(
                    f"{hash_expr} IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"
                ),
                num_buckets,
            )
            for num_buckets, hashes in self.hashes_by_pieces.items()
        ]
        return F.coalesce(*bucket_counts, F.lit(1))

    def gather(self, df: DataFrame, salt_by: str, num_partitions: int) -> DataFrame:
        """Salt `df` and repartition by key and salt, so later operations on those columns need no further shuffle."""
        return self.deal(df, salt_by).repartition(
            num_partitions, *self.keys, SALT_COLUMN
        )

    def deal(self, df: DataFrame, salt_by: str | None = None) -> DataFrame:
        """Add a salt column that assigns each row to one of its key's buckets by hashing `salt_by`.

        If no column distinguishes the rows, omit `salt_by` to use the input partition ID. Neither is random
        or depends on row order, so a retried task assigns each row to the same bucket.
        """
        salt_source = F.xxhash64(salt_by) if salt_by else F.spark_partition_id()
        return df.withColumn(
            SALT_COLUMN, F.pmod(salt_source, self.pieces()).cast("int")
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key, adding the salt column."""
        return df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self.pieces() - 1))
        )
