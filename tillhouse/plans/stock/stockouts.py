"""Stockout periods, stockout rates and estimated lost sales."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    available_units,
    days_between,
    is_out_of_stock,
    month_of,
    safe_divide,
    sum_columns,
)
from tillhouse.model import (
    ARTICLES,
    START_DATE,
    END_DATE,
    ARTICLE_STORE_KEYS,
    SALES,
    SNAPSHOTS,
)
from tillhouse.operators.joins import as_of_join, lookup
from tillhouse.operators.ordered import with_window_columns, lag_value, running_sum
from tillhouse.operators.skew import HotKeys
from tillhouse.plans.stock.timeline import (
    SNAPSHOT_ORDER,
    build_daily_ledger,
    get_daily_snapshots,
    article_store_window,
)
from tillhouse.sources.dataset import Dataset


def stockout_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of consecutive out-of-stock snapshots per article-store pair, and its restock date.

    Uses gaps-and-islands grouping: a run's snapshots and the restock snapshot that ends it all have the same
    number of preceding in-stock snapshots.
    """
    snapshots = (
        Dataset(spark, data_dir)
        .raw(SNAPSHOTS)
        .select(*ARTICLE_STORE_KEYS, *SNAPSHOT_ORDER, is_out_of_stock().alias("is_out"))
    )
    hot_keys = HotKeys.find(snapshots, ARTICLE_STORE_KEYS)
    in_stock_flag = F.expr("int(NOT is_out)")
    windowed = with_window_columns(
        snapshots,
        hot_keys,
        SNAPSHOT_ORDER,
        stocked=running_sum(in_stock_flag),
        was_out=lag_value("is_out"),
    )
    runs = (
        windowed.where("is_out OR was_out")
        .groupBy(
            *ARTICLE_STORE_KEYS,
            (F.col("stocked") - in_stock_flag).alias("stocked_before"),
        )
        .agg(
            F.expr(
                "max(snapshot_id) FILTER (WHERE was_out IS NOT TRUE) AS first_snapshot_id"
            ),
            F.expr("min(snapshot_on) AS start_on"),
            F.expr("max(snapshot_on) FILTER (WHERE is_out) AS end_on"),
            F.expr("count_if(is_out) AS observations"),
            F.expr("max(snapshot_on) FILTER (WHERE NOT is_out) AS restocked_on"),
        )
    )
    days_out = days_between("start_on", "restocked_on").alias("days_out")
    return runs.select(
        "first_snapshot_id",
        *ARTICLE_STORE_KEYS,
        "start_on",
        "end_on",
        "observations",
        "restocked_on",
        days_out,
    )


def sales_with_stock_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each sale to the latest snapshot for its article and store, and flag sales made during a stockout.

    A flagged sale indicates an incorrect or stale snapshot. Snapshots after the sale date are never used.
    """
    dataset = Dataset(spark, data_dir)
    sales = dataset.merged(SALES).select("sale_id", *ARTICLE_STORE_KEYS, "sold_on")
    stock = get_daily_snapshots(dataset.raw(SNAPSHOTS)).select(
        *ARTICLE_STORE_KEYS, *SNAPSHOT_ORDER, available_units().alias("available")
    )
    return as_of_join(
        sales,
        stock,
        ARTICLE_STORE_KEYS,
        "sold_on",
        "snapshot_on",
        spread_by="sale_id",
        like=dataset.raw(SALES),
    ).select(
        *sales.columns,
        "snapshot_id",
        days_between("snapshot_on", "sold_on").alias("snapshot_age_days"),
        "available",
        F.expr("available <= 0 AS sold_while_out"),
    )


def stockout_days_by_category(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = START_DATE,
    end: date = END_DATE,
    max_age_days: int = 27
) -> DataFrame:
    """Compute the share of days that articles were out of stock, by month, store and top-level category.

    A snapshot is valid until the next one, up to an age of `max_age_days`. These intervals are split at month
    boundaries and their lengths summed, which avoids exploding to one row per day.
    """
    dataset = Dataset(spark, data_dir)
    may_overlap_period = F.col("snapshot_on").between(
        start - timedelta(max_age_days), end
    )
    snapshots = get_daily_snapshots(dataset.raw(SNAPSHOTS).where(may_overlap_period))
    day_before_next = F.date_sub(
        F.lead("snapshot_on").over(article_store_window("snapshot_on")), 1
    )
    intervals = snapshots.select(
        *ARTICLE_STORE_KEYS,
        is_out_of_stock().alias("is_out"),
        F.greatest("snapshot_on", F.lit(start)).alias("first_day"),
        F.least(
            day_before_next, F.date_add("snapshot_on", max_age_days), F.lit(end)
        ).alias("last_day"),
    )
    months = F.sequence(
        month_of("first_day"), month_of("last_day"), F.expr("INTERVAL 1 MONTH")
    )
    overlap_days = F.expr(
        "datediff(least(last_day, last_day(month_start)), greatest(first_day, month_start)) + 1"
    )
    monthly_by_pair = (
        intervals.where("first_day <= last_day")
        .withColumn("month_start", F.explode(months))
        .withColumn("days", overlap_days)
        .groupBy(*ARTICLE_STORE_KEYS, "month_start")
        .agg(
            F.expr("sum(days) AS observed_days"),
            F.expr("sum(IF(is_out, days, 0)) AS out_days"),
        )
    )
    categories = dataset.merged(ARTICLES).select("article_id", "category_l1")
    return (
        lookup(
            monthly_by_pair,
            categories,
            "article_id",
            spread_by="store_id",
            like=dataset.raw(SNAPSHOTS),
        )
        .groupBy("month_start", "store_id", "category_l1")
        .agg(
            *sum_columns("observed_days", "out_days"),
            safe_divide(F.sum("out_days"), F.sum("observed_days")).alias("out_rate"),
            F.expr("count_if(out_days > 0) AS articles_out"),
        )
    )


def lost_sales_estimate(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = START_DATE,
    end: date = END_DATE
) -> DataFrame:
    """Estimate the units and revenue lost to stockouts from each pair's average sales on in-stock days.

    Stock status is forward-filled from the latest snapshot. Only pairs with both in-stock and out-of-stock days
    are returned.
    """
    dataset = Dataset(spark, data_dir)
    window = article_store_window("day")
    ledger = build_daily_ledger(
        dataset,
        dataset.raw(SNAPSHOTS).where(F.col("snapshot_on") <= end),
        dataset.merged_between(SALES, start, end),
    )
    next_event_day = F.coalesce(F.lead("day").over(window), F.lit(end + timedelta(1)))
    intervals = ledger.withColumns(
        {
            "is_out": F.last(is_out_of_stock(), ignorenulls=True).over(window),
            "days": F.greatest(
                days_between(F.greatest("day", F.lit(start)), next_event_day), F.lit(0)
            ),
        }
    )
    totals = intervals.groupBy(*ARTICLE_STORE_KEYS).agg(
        F.expr("int(sum(days) FILTER (WHERE is_out)) AS out_days"),
        F.expr("int(sum(days) FILTER (WHERE NOT is_out)) AS stocked_days"),
        F.expr("sum(units) FILTER (WHERE NOT is_out) AS stocked_units"),
        F.expr("sum(revenue) FILTER (WHERE NOT is_out) AS stocked_revenue"),
    )
    return totals.where("out_days > 0 AND stocked_days > 0").selectExpr(
        *ARTICLE_STORE_KEYS,
        "out_days",
        "stocked_days",
        "stocked_units",
        "double(stocked_units) * out_days / stocked_days AS lost_units",
        "double(stocked_revenue) * out_days / stocked_days AS lost_revenue",
    )
