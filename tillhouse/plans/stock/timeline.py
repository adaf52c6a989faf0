"""Stock and sales time series for each article-store pair.

Results have at most one row per pair and day. Snapshots and sales are aggregated by day before being partitioned
by pair, so window partitions are bounded by the number of days, however skewed the input is.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.measures import available_units, sum_columns, total_net_amount
from tillhouse.model import ARTICLES, ARTICLE_STORE_KEYS, PROVIDERS, SALES, SNAPSHOTS
from tillhouse.operators.dedupe import get_latest_per_key
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.session import estimate_num_partitions
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.folders import materialize

# Sort key for a pair's snapshots, from oldest to newest.
SNAPSHOT_ORDER = ("snapshot_on", "snapshot_id")
_MEASURE_COLUMNS = [
    name
    for name in SNAPSHOTS.columns
    if name not in (*ARTICLE_STORE_KEYS, *SNAPSHOT_ORDER)
]


def article_store_window(date_column: str) -> WindowSpec:
    return Window.partitionBy(*ARTICLE_STORE_KEYS).orderBy(date_column)


def get_latest_snapshots(
    snapshots: DataFrame, as_of: date, *measure_columns: str
) -> DataFrame:
    """Return each pair's latest snapshot up to `as_of`, with `available`, `measure_columns` and `snapshot_count`."""
    snapshots_as_of = snapshots.where(F.col("snapshot_on") <= as_of).withColumn(
        "available", available_units()
    )
    selected = snapshots_as_of.select(
        *ARTICLE_STORE_KEYS, *SNAPSHOT_ORDER, "available", *measure_columns
    )
    return get_latest_per_key(
        selected,
        ARTICLE_STORE_KEYS,
        SNAPSHOT_ORDER,
        F.count("*").alias("snapshot_count"),
    )


def get_daily_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots, keeping the latest per pair and day."""
    return snapshots.groupBy(*ARTICLE_STORE_KEYS, "snapshot_on").agg(
        *_latest_snapshot_aggs()
    )


def build_daily_ledger(
    dataset: Dataset, snapshots: DataFrame, sales: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Combine `snapshots` and `sales` from `dataset` into one row per pair and `day` with a snapshot or a sale.

    Each row has the measures of the day's latest snapshot (null if there is none), `units` sold and `revenue`.
    The result is partitioned by pair, ready for `article_store_window`.
    """
    num_partitions = estimate_num_partitions(
        dataset.spark, dataset.raw(SNAPSHOTS).count() + dataset.raw(SALES).count()
    )
    sale_events = sales.selectExpr(
        *ARTICLE_STORE_KEYS,
        "sold_on AS day",
        "quantity AS units",
        "quantity",
        "unit_price",
        "discount_pct",
    )
    events = union_all([snapshots.withColumnRenamed("snapshot_on", "day"), sale_events])
    return (
        events.repartition(num_partitions, *ARTICLE_STORE_KEYS, "day")
        .groupBy(*ARTICLE_STORE_KEYS, "day")
        .agg(
            *_latest_snapshot_aggs(),
            *sum_columns("units"),
            total_net_amount().alias("revenue"),
            *extra_aggs,
        )
        .repartition(num_partitions, *ARTICLE_STORE_KEYS)
    )


def get_supply_terms(dataset: Dataset) -> DataFrame:
    """Return `provider_id`, `lead_days` and `list_price` per article. `lead_days` is null for unknown providers."""
    articles = dataset.merged(ARTICLES).select(
        "article_id", "provider_id", "list_price"
    )
    providers = dataset.merged(PROVIDERS).select("provider_id", "lead_days")
    return materialize(
        lookup(
            articles,
            providers,
            "provider_id",
            spread_by="article_id",
            like=dataset.raw(ARTICLES),
        )
    )


def _latest_snapshot_aggs() -> list[Column]:
    return [
        F.expr(f"max_by({name}, snapshot_id) AS {name}")
        for name in ("snapshot_id", *_MEASURE_COLUMNS)
    ]
