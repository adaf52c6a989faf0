"""Stockout risk prediction."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import available_units, days_between, is_out_of_stock
from tillhouse.learning.evaluation import publish_predictions, risk_quality
from tillhouse.learning.models import fit_logistic
from tillhouse.model import END_DATE, ARTICLE_STORE_KEYS, PROVIDERS, SALES, SNAPSHOTS
from tillhouse.operators.dedupe import merge_duplicates
from tillhouse.operators.joins import lookup
from tillhouse.operators.rules import is_out_of_range
from tillhouse.plans.stock.timeline import (
    build_daily_ledger,
    article_store_window,
    get_supply_terms,
)
from tillhouse.session import estimate_num_partitions
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.folders import materialize

# Time constant of the exponentially weighted demand rate: a sale's weight decays by a factor of e in this many days.
DEMAND_MEMORY_DAYS = 45

FEATURES = {
    "stock": "ln(available)",
    "stock_squared": "pow(ln(available), 2)",
    "pace": "ln(0.01 + pace)",
    "chance_to_sell_out": "exp(-available / (0.1 + 14 * pace))",
    "is_below_min": "available < min_level",
    "min_level": "ln(1 + greatest(bigint(min_level), 0))",
    "has_no_levels": "min_level IS NULL",
    "awaits_delivery": "in_transit > 0",
    "lead_time": "ln(lead_days)",
    "has_no_lead_time": "lead_days IS NULL",
    "days_until_delivery": "IF(in_transit > 0, ln(1 + greatest(lead_days - days_awaited, 0)), 0)",
    "past_out_share": "ln((days_out + 0.1) / (days_counted + 2))",
    "counts_per_day": "ln(days_counted / (days_known + 7))",
    "days_since_count": "ln(days_since_count)",
}


def stockout_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    train_until: date = date(2024, 9, 30),
    end: date = END_DATE,
    horizon_days: int = 14,
    training_days: int = 365,
) -> DataFrame:
    """Predict the probability of an observed stockout within `horizon_days` for in-stock snapshots after `train_until`.

    Features use the article-store pair's full history through the end of the snapshot date. Training uses
    snapshots from the `training_days` (365 by default) before `train_until` that are old enough for their
    labels to be known by then.
    """
    dataset = Dataset(spark, data_dir)
    horizon = timedelta(horizon_days)
    train_start = train_until - timedelta(training_days)
    daily_features = build_daily_stock_features(dataset, end, horizon_days)
    in_stock = dataset.raw(SNAPSHOTS).where(
        F.col("snapshot_on").between(train_start, end - horizon) & ~is_out_of_stock()
    )
    lead_times = (
        get_supply_terms(dataset)
        .where(~is_out_of_range(PROVIDERS, "lead_days"))
        .select("article_id", "lead_days")
    )
    num_partitions = estimate_num_partitions(spark, dataset.raw(SNAPSHOTS).count())
    features_df = lookup(
        in_stock,
        daily_features,
        [*ARTICLE_STORE_KEYS, "snapshot_on"],
        "snapshot_id",
        tasks=num_partitions,
    )
    features_df = features_df.withColumn("available", available_units())
    features_df = materialize(
        lookup(
            features_df,
            lead_times,
            "article_id",
            "snapshot_id",
            like=in_stock,
            tasks=num_partitions,
        )
    )

    train_df = features_df.where(
        (F.col("snapshot_on") <= train_until - horizon) & F.col("went_out").isNotNull()
    )
    risk = fit_logistic(train_df, FEATURES, "went_out")
    inference_df = features_df.where(F.col("snapshot_on") > train_until)
    predictions = inference_df.select(
        "snapshot_id", *ARTICLE_STORE_KEYS, "went_out", risk.alias("risk")
    )
    return publish_predictions(
        predictions,
        "stockout_risk",
        partial(risk_quality, outcome="went_out"),
        lake_dir,
    )


def build_daily_stock_features(
    dataset: Dataset, end: date, horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the `went_out` label for each article, store and snapshot date."""
    sales = dataset.raw(SALES).where(
        (F.col("sold_on") <= end) & ~is_out_of_range(SALES, "quantity")
    )
    snapshots = dataset.raw(SNAPSHOTS).where(F.col("snapshot_on") <= end)
    # Deduplicate only within each sale date to avoid leaking data from later dates.
    partitioned_sales = sales.repartition(
        estimate_num_partitions(dataset.spark, dataset.raw(SALES).count()),
        "sale_id",
        "sold_on",
    )
    ledger = build_daily_ledger(
        dataset,
        snapshots,
        merge_duplicates(partitioned_sales, "sale_id", "sold_on"),
        F.bool_or(is_out_of_stock()).alias("was_out"),
    )

    history_window = article_store_window("day_no")
    day_no = F.col("day_no")
    # Day numbers are relative to `end` and never positive, so the weight cannot overflow on long histories.
    decay_weight = F.exp(day_no / DEMAND_MEMORY_DAYS)
    first_snapshot_day = F.min(day_no).over(history_window)
    last_day_without_order = F.coalesce(
        F.max(F.when(F.col("in_transit") <= 0, day_no)).over(history_window),
        first_snapshot_day,
    )
    return (
        ledger.withColumn("day_no", days_between(end, "day"))
        .withColumn(
            "pace",
            F.try_divide(
                F.sum(F.col("units") * decay_weight).over(history_window), decay_weight
            )
            / DEMAND_MEMORY_DAYS,
        )
        .where("was_out IS NOT NULL")
        .select(
            *ARTICLE_STORE_KEYS,
            F.col("day").alias("snapshot_on"),
            "pace",
            F.count("*").over(history_window).alias("days_counted"),
            F.count_if("was_out").over(history_window).alias("days_out"),
            (day_no - first_snapshot_day).alias("days_known"),
            (day_no - F.lag(day_no).over(history_window)).alias("days_since_count"),
            (day_no - last_day_without_order).alias("days_awaited"),
            F.max("was_out")
            .over(history_window.rangeBetween(1, horizon_days))
            .alias("went_out"),
        )
    )
