"""Inject anomalies into stored tables at known rates to verify that the data quality jobs detect them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import model
from tillhouse.functions.draws import RowRandomGenerator
from tillhouse.model import ARTICLES, SALES, SNAPSHOTS
from tillhouse.operators import anomalies
from tillhouse.sources.dataset import Dataset


def inject_duplicates_and_nulls(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = SALES.name,
    seed: int = 42,
    duplicate_rate: float = model.DUPLICATE_RATE,
    null_rate: float = model.NULL_RATE,
) -> DataFrame:
    """Append an exact number of duplicate rows to a table, then set a fraction of its string values to null.

    This simulates corruption from upstream retries, for testing the cleaning jobs. The number of duplicates is
    `duplicate_rate` times the row count, rounded down. Duplicates are flagged in `is_copy`.
    """
    source_table = model.get_table(table)
    return anomalies.spoil(
        Dataset(spark, data_dir).raw(source_table),
        source_table.id,
        duplicate_rate,
        null_rate,
        seed,
        table,
    )


def inject_out_of_range(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = 42,
    rate: float = model.OUT_OF_RANGE_RATE,
) -> DataFrame:
    """Multiply the stock by 1,000 in one sample of snapshots, and shift the date 100 years ahead in another.

    Affected rows are flagged so that the range check's results can be compared with the injected anomalies.
    """
    snapshots = (
        Dataset(spark, data_dir)
        .raw(SNAPSHOTS)
        .select("snapshot_id", *model.ARTICLE_STORE_KEYS, "snapshot_on", "on_hand")
    )
    return anomalies.inject_outlier_values(
        snapshots, "on_hand", "snapshot_on", rate, _snapshot_draws(seed)
    )


def inject_broken_references(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = 42,
    rate: float = model.BROKEN_REFERENCE_RATE,
) -> DataFrame:
    """Assign nonexistent article ids to a fraction of the stock snapshots, keeping the original id in its own column.

    Affected rows are flagged so that the orphan check's results can be compared with the injected anomalies.
    """
    dataset = Dataset(spark, data_dir)
    snapshots = dataset.raw(SNAPSHOTS).selectExpr(
        "snapshot_id",
        "store_id",
        "snapshot_on",
        "article_id AS original_article_id",
        "article_id",
    )
    return anomalies.inject_orphan_keys(
        snapshots, "article_id", dataset.raw(ARTICLES), rate, _snapshot_draws(seed)
    )


def _snapshot_draws(seed: int) -> RowRandomGenerator:
    return RowRandomGenerator(seed, SNAPSHOTS.name, F.col(SNAPSHOTS.id))
