"""Stock positions, days of cover and inventory valuation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    available_units,
    days_between,
    month_of,
    divide_if_positive,
    sales_totals,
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
from tillhouse.operators.frames import union_all, fill_nulls_with_zero
from tillhouse.operators.joins import lookup
from tillhouse.plans.stock.timeline import (
    SNAPSHOT_ORDER,
    build_daily_ledger,
    get_latest_snapshots,
    article_store_window,
)
from tillhouse.sources.dataset import Dataset

COVER_DAYS = 90


def stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute available and projected stock per snapshot, flag understock and overstock, and suggest an order.

    Available stock is on hand minus reserved; projected stock adds units in transit. For a pair below its
    minimum, the suggested order brings projected stock up to the maximum.
    """
    snapshots = (
        Dataset(spark, data_dir)
        .raw(SNAPSHOTS)
        .withColumn("available", available_units())
    )
    return snapshots.withColumn(
        "projected", F.expr("available + in_transit")
    ).selectExpr(
        "snapshot_id",
        *ARTICLE_STORE_KEYS,
        "snapshot_on",
        "available",
        "projected",
        "available <= 0 AS is_out",
        "coalesce(available < min_level, false) AS below_min",
        "coalesce(available > max_level, false) AS over_max",
        "IF(available < min_level, greatest(max_level - projected, 0), 0) AS suggested_order",
    )


def latest_stock(
    spark: SparkSession, data_dir: str, *, as_of: date = END_DATE
) -> DataFrame:
    """Return the latest snapshot for each article-store pair, with its age in days.

    Snapshots dated after `as_of` are treated as invalid and ignored. All measures come from the same snapshot.
    """
    measure_columns = ("on_hand", "in_transit", "reserved", "min_level", "max_level")
    latest = get_latest_snapshots(
        Dataset(spark, data_dir).raw(SNAPSHOTS), as_of, *measure_columns
    )
    age_days = days_between("snapshot_on", as_of).alias("age_days")
    return latest.select(
        *ARTICLE_STORE_KEYS,
        "snapshot_id",
        "snapshot_on",
        *measure_columns,
        age_days,
        "snapshot_count",
    )


def stock_cover_and_dead_stock(
    spark: SparkSession, data_dir: str, *, as_of: date = END_DATE
) -> DataFrame:
    """Compute days of cover at the trailing 90-day sales rate, and flag dead stock.

    Low cover calls for a reorder, and dead stock for a markdown or a transfer.
    """
    dataset = Dataset(spark, data_dir)
    is_recent = F.col("sold_on") > as_of - timedelta(COVER_DAYS)
    sales_by_pair = (
        dataset.merged(SALES)
        .where(F.col("sold_on") <= as_of)
        .groupBy(*ARTICLE_STORE_KEYS)
        .agg(
            F.sum(F.when(is_recent, F.col("quantity"))).alias("units_90d"),
            F.max("sold_on").alias("last_sold_on"),
        )
    )
    stock = get_latest_snapshots(dataset.raw(SNAPSHOTS), as_of).join(
        sales_by_pair, list(ARTICLE_STORE_KEYS), "left"
    )
    cover_expr = f"CASE WHEN available <= 0 THEN 0 WHEN units_90d > 0 THEN available * {COVER_DAYS} / units_90d END"
    return fill_nulls_with_zero(stock, "units_90d").selectExpr(
        *ARTICLE_STORE_KEYS,
        "available",
        "units_90d",
        "last_sold_on",
        "CASE WHEN available <= 0 THEN 'out' WHEN units_90d <= 0 THEN 'dead' ELSE 'moving' END AS stock_state",
        f"{cover_expr} AS days_of_cover",
    )


def stock_count_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = END_DATE,
    max_age_days: int = 28,
) -> DataFrame:
    """List the article-store pairs due for a stock count, with their sales totals since the last count.

    Orders and stockout metrics depend on an up-to-date count. A pair is included if its sales since the last
    count exceed its on-hand plus in-transit units. A pair with sales in the last 90 days is also included if it
    was never counted or its last count is older than `max_age_days`.
    """
    dataset = Dataset(spark, data_dir)
    has_recent_sales = days_between("last_sold_on", as_of) < COVER_DAYS
    reason = (
        F.when(has_recent_sales & F.isnull("snapshot_on"), "never_counted")
        .when(F.expr("units > bigint(on_hand) + in_transit"), "sold_beyond_stock")
        .when(
            has_recent_sales & (days_between("snapshot_on", as_of) > max_age_days),
            "overdue",
        )
    )
    return (
        dataset.merged(SALES)
        .where(F.col("sold_on") <= as_of)
        .groupBy(*ARTICLE_STORE_KEYS, "sold_on")
        .agg(*sales_totals())
        .join(
            get_latest_snapshots(
                dataset.raw(SNAPSHOTS), as_of, "on_hand", "in_transit"
            ),
            list(ARTICLE_STORE_KEYS),
            "left",
        )
        .where("snapshot_on IS NULL OR sold_on > snapshot_on")
        .groupBy(*ARTICLE_STORE_KEYS, "snapshot_on", "on_hand", "in_transit")
        .agg(
            *sum_columns("sale_count", "units", "revenue"),
            F.max("sold_on").alias("last_sold_on"),
        )
        .withColumn("reason", reason)
        .where("reason IS NOT NULL")
        .selectExpr(
            *ARTICLE_STORE_KEYS,
            "snapshot_on AS last_counted_on",
            "sale_count",
            "units",
            "double(revenue)",
            "reason",
        )
    )


def month_end_stock_value(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = START_DATE,
    end: date = END_DATE,
) -> DataFrame:
    """Compute each store's month-end stock value at list price, and the monthly turnover of those articles.

    A pair's stock is forward-filled into months without a snapshot.
    """
    dataset = Dataset(spark, data_dir)
    first_month = month_of(F.lit(start))
    last_month = month_of(F.lit(end))
    snapshots = dataset.raw(SNAPSHOTS).select(
        *ARTICLE_STORE_KEYS,
        F.greatest(month_of("snapshot_on"), first_month).alias("month"),
        F.struct(*SNAPSHOT_ORDER, "on_hand").alias("counted"),
    )
    sales = dataset.merged(SALES).select(
        *ARTICLE_STORE_KEYS,
        month_of("sold_on").alias("month"),
        F.col("quantity").alias("units"),
    )
    monthly_activity = (
        union_all([snapshots, sales])
        .where(F.col("month").between(first_month, last_month))
        .groupBy(*ARTICLE_STORE_KEYS, "month")
        .agg(F.expr("max(counted).on_hand AS on_hand"), *sum_columns("units"))
    )
    valid_until = F.coalesce(
        F.add_months(F.lead("month").over(article_store_window("month")), -1),
        last_month,
    )
    stock = monthly_activity.withColumns(
        {
            "on_hand": F.last("on_hand", ignorenulls=True).over(
                article_store_window("month")
            ),
            "holds_until": valid_until,
        }
    ).where("on_hand IS NOT NULL")
    prices = dataset.merged(ARTICLES).select("article_id", "list_price")
    return (
        lookup(
            stock,
            prices,
            "article_id",
            spread_by="store_id",
            like=dataset.raw(SNAPSHOTS),
        )
        .withColumn(
            "each_month",
            F.expr("explode(sequence(month, holds_until, INTERVAL 1 MONTH))"),
        )
        .groupBy(F.last_day("each_month").alias("month_end"), "store_id")
        .agg(
            F.expr("count(*) AS article_count"),
            F.expr("sum(on_hand) AS stock_units"),
            F.expr("double(coalesce(sum(on_hand * list_price), 0)) AS stock_value"),
            F.expr("count_if(list_price IS NULL) AS unpriced_articles"),
            F.expr("sum(IF(each_month = month, units, 0)) AS units_sold"),
        )
        .withColumn("turnover", divide_if_positive("units_sold", "stock_units"))
    )


def stock_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock decreases between consecutive snapshots that sales don't account for.

    Deliveries aren't recorded and can mask shrinkage, so the result is a lower bound.
    """
    dataset = Dataset(spark, data_dir)
    window = article_store_window("day")
    snapshots = (
        build_daily_ledger(dataset, dataset.raw(SNAPSHOTS), dataset.merged(SALES))
        .withColumn("sold_so_far", F.sum("units").over(window))
        .where("snapshot_id IS NOT NULL")
    )
    units_sold = F.col("sold_so_far") - F.lag("sold_so_far").over(window)
    return snapshots.select(
        *ARTICLE_STORE_KEYS,
        F.col("day").alias("to_on"),
        F.lag("day").over(window).alias("from_on"),
        units_sold.alias("units_sold"),
        (F.lag("on_hand").over(window) - units_sold - F.col("on_hand")).alias(
            "missing_units"
        ),
    ).where("missing_units > 0")
