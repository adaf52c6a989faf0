"""Inject anomalies into tables to test the cleaning and validation jobs.

Random values are derived from row identity, so a seed gives the same result for any row order or partitioning.
"""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import InvalidOptionError
from tillhouse.functions.draws import RowRandomGenerator
from tillhouse.operators.dedupe import count_copies, split_by_masks
from tillhouse.operators.frames import repeat_rows
from tillhouse.operators.ids import build_duplicate_masks
from tillhouse.operators.sampling import sample_exactly
from tillhouse.sources.folders import materialize

OUTLIER_FACTOR = 1000
OUTLIER_OFFSET_YEARS = 100
# Orphan keys are drawn from a block of 2 ** 20 consecutive ids that the parent table doesn't use.
_BLOCK_BITS = 20


def spoil(
    rows: DataFrame,
    key: str,
    duplicate_rate: float,
    null_rate: float,
    seed: int,
    scope: str,
) -> DataFrame:
    """Apply `inject_duplicates_and_nulls_distinct` to a table that may already contain duplicate rows.

    A row is identified by its content and its index among identical rows. Only rows with duplicate ids are
    grouped, materialized and numbered.
    """
    duplicates_df, unique_df = split_by_masks(
        rows, key, materialize(build_duplicate_masks(rows, key))
    )
    numbered_df = repeat_rows(
        materialize(count_copies(duplicates_df, "_copies")), "_copies", "_copy_no"
    )
    # xxhash64 skips nulls, so include a null flag for each column.
    row_hash = F.xxhash64(
        *rows.columns, *[F.isnull(column) for column in rows.columns], "_copy_no"
    ).alias("_row")
    distinct_df = numbered_df.unionByName(
        unique_df.withColumn("_copy_no", F.lit(1))
    ).select(*rows.columns, row_hash)
    rng = RowRandomGenerator(seed, scope, F.col("_row"))
    return inject_duplicates_and_nulls_distinct(
        distinct_df, rows.count(), duplicate_rate, null_rate, rng
    ).drop("_row")


def inject_duplicates_and_nulls_distinct(
    rows: DataFrame,
    row_count: int,
    duplicate_rate: float,
    null_rate: float,
    rng: RowRandomGenerator,
) -> DataFrame:
    """Append duplicates, flagged in `is_copy`, then inject nulls into the string columns of originals and duplicates.

    A duplicate can therefore differ from its original, simulating an upstream retry that loses values.
    """
    with_duplicates_df = append_duplicates(rows, row_count, duplicate_rate, rng)
    return null_text(
        with_duplicates_df, null_rate, replace(rng, row=F.xxhash64(rng.row, "is_copy"))
    )


def get_duplicate_count(row_count: int, rate: float) -> int:
    """Return `row_count * rate`, rounded down. Uses Decimal because float error would turn 100 * 0.29 into 28."""
    if not 0 <= rate <= 1:
        raise InvalidOptionError(f"{rate} isn't a share of the rows.")
    return int(row_count * Decimal(str(rate)))


def append_duplicates(
    rows: DataFrame, row_count: int, rate: float, rng: RowRandomGenerator
) -> DataFrame:
    """Duplicate exactly `get_duplicate_count` rows once each, sampled uniformly without replacement."""
    sampled_df = sample_exactly(
        rows,
        row_count,
        get_duplicate_count(row_count, rate),
        rng.fraction("copy"),
        rows.columns,
    )
    return rows.withColumn("is_copy", F.lit(False)).unionByName(
        sampled_df.withColumn("is_copy", F.lit(True))
    )


def null_text(rows: DataFrame, rate: float, rng: RowRandomGenerator) -> DataFrame:
    """Set each value in each string column to null independently with probability `rate`."""
    text_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    return rows.withColumns(
        {
            name: F.when(~rng.chance(f"null/{name}", rate), F.col(name))
            for name in text_columns
        }
    )


def inject_outlier_values(
    rows: DataFrame,
    value_column: str,
    date_column: str,
    rate: float,
    rng: RowRandomGenerator,
) -> DataFrame:
    """Scale up `value_column` and shift `date_column` far into the future, independently with probability `rate`.

    Affected rows are flagged in `value_hit` and `date_hit`.
    """
    flagged_df = rows.withColumns(
        {
            "value_hit": rng.chance("extreme", rate),
            "date_hit": rng.chance("far_off", rate),
        }
    )
    return flagged_df.withColumns(
        {
            value_column: F.col(value_column)
            * F.when(F.col("value_hit"), OUTLIER_FACTOR).otherwise(1).cast("bigint"),
            date_column: F.when(
                F.col("date_hit"), F.add_months(date_column, 12 * OUTLIER_OFFSET_YEARS)
            ).otherwise(F.col(date_column)),
        }
    )


def inject_orphan_keys(
    rows: DataFrame,
    column: str,
    parent_df: DataFrame,
    rate: float,
    rng: RowRandomGenerator,
) -> DataFrame:
    """Change `column` to a different id absent from `parent_df` with probability `rate`, flagged in `is_broken`."""
    unused_id = rng.integer("missing_id", 0, 2**_BLOCK_BITS - 2) + (
        _find_unused_id_block(parent_df, column) << _BLOCK_BITS
    )
    orphan_id = unused_id + unused_id.eqNullSafe(F.col(column)).cast("int")
    return rows.withColumn(
        "is_broken", rng.chance(f"broken/{column}", rate)
    ).withColumn(column, F.when(F.col("is_broken"), orphan_id).otherwise(F.col(column)))


def _find_unused_id_block(parent_df: DataFrame, column: str) -> int:
    """Return the first block of positive ids unused by `parent_df`. Incrementing its maximum id could overflow."""
    used_blocks_df = parent_df.select(
        F.shiftright(F.col(column).cast("bigint"), _BLOCK_BITS).alias("block")
    ).distinct()
    next_blocks_df = used_blocks_df.where("block >= 0").selectExpr("block + 1 AS block")
    candidates_df = next_blocks_df.unionByName(
        parent_df.sparkSession.range(1, 2, numPartitions=1).toDF("block")
    )
    return (
        candidates_df.join(used_blocks_df, "block", "left_anti")
        .agg(F.min("block"))
        .first()[0]
    )
