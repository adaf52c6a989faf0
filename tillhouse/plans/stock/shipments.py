"""Deliveries inferred from in-transit stock, since no table records them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import days_between
from tillhouse.model import START_DATE, END_DATE, ARTICLE_STORE_KEYS, SNAPSHOTS
from tillhouse.operators.joins import lookup
from tillhouse.plans.stock.timeline import (
    get_daily_snapshots,
    article_store_window,
    get_supply_terms,
)
from tillhouse.sources.dataset import Dataset


def inferred_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = START_DATE,
    end: date = END_DATE
) -> DataFrame:
    """Infer shipments from in-transit stock and flag those that exceeded the provider's lead time.

    A shipment is a run of a pair's consecutive snapshots with the same in-transit quantity. It was ordered after
    the preceding snapshot and received by the following one. It is `late` if the run alone spans the lead time,
    `on_time` if the longest duration those two snapshots allow is within the lead time, and otherwise `unsure`.
    """
    dataset = Dataset(spark, data_dir)
    snapshots = dataset.raw(SNAPSHOTS).where(F.col("snapshot_on").between(start, end))
    window = article_store_window("snapshot_on")
    window_columns = {
        "day_before": F.lag("snapshot_on").over(window),
        "awaited_before": F.lag("in_transit").over(window),
        "last_day": F.max("snapshot_on").over(Window.partitionBy(*ARTICLE_STORE_KEYS)),
    }
    changes = (
        get_daily_snapshots(snapshots)
        .withColumns(window_columns)
        .where("in_transit IS DISTINCT FROM awaited_before")
    )
    runs = changes.select(
        *ARTICLE_STORE_KEYS,
        F.col("snapshot_on").alias("first_seen_on"),
        F.coalesce(F.lead("day_before").over(window), "last_day").alias("last_seen_on"),
        F.col("in_transit").alias("units"),
        F.col("day_before").alias("ordered_after"),
        F.lead("snapshot_on").over(window).alias("received_by"),
    )
    lead_days = F.col("lead_days")
    delivery_status = (
        F.when(lead_days.isNull() | (lead_days < 1), "no_lead_time")
        .when(days_between("first_seen_on", "last_seen_on") >= lead_days, "late")
        .when(days_between("ordered_after", "received_by") - 1 <= lead_days, "on_time")
        .otherwise("unsure")
    )
    shipments = lookup(
        runs.where("units > 0"),
        get_supply_terms(dataset),
        "article_id",
        "store_id",
        like=snapshots,
    )
    return shipments.select(
        *runs.columns, "provider_id", "lead_days", delivery_status.alias("verdict")
    )
