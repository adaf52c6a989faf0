"""Replenishment orders, inter-store transfers and provider performance."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    is_out_of_stock,
    safe_divide,
    divide_if_positive,
    sum_columns,
    total_net_amount,
)
from tillhouse.model import (
    ARTICLES,
    END_DATE,
    ARTICLE_STORE_KEYS,
    PROVIDERS,
    RETURNS,
    SALES,
    SNAPSHOTS,
    STORES,
)
from tillhouse.operators.frames import union_all, cast_to_double, fill_nulls_with_zero
from tillhouse.plans.stock.timeline import get_latest_snapshots, get_supply_terms
from tillhouse.sources.dataset import Dataset


def replenishment_list(
    spark: SparkSession, data_dir: str, *, as_of: date = END_DATE, demand_days: int = 90
) -> DataFrame:
    """List orders for article-store pairs expected to fall below their minimum stock within the lead time.

    Daily demand is the mean over the last `demand_days`. The order quantity is the maximum level minus available
    and in-transit stock.
    """
    dataset = Dataset(spark, data_dir)
    recent_sales = dataset.merged_between(
        SALES, as_of - timedelta(demand_days - 1), as_of
    )
    stock = (
        get_latest_snapshots(
            dataset.raw(SNAPSHOTS), as_of, "in_transit", "min_level", "max_level"
        )
        .join(
            recent_sales.groupBy(*ARTICLE_STORE_KEYS).agg(
                F.sum("quantity").alias("units")
            ),
            list(ARTICLE_STORE_KEYS),
            "left",
        )
        .join(get_supply_terms(dataset), "article_id")
    )
    # Multiply both sides by the number of days to avoid division and keep the comparison exact.
    needs_reorder = f"(available - min_level) * {demand_days} < CAST(units AS DECIMAL(20)) * lead_days"
    return (
        fill_nulls_with_zero(stock, "units")
        .where(f"max_level IS NOT NULL AND {needs_reorder}")
        .selectExpr(
            *ARTICLE_STORE_KEYS,
            "provider_id",
            "available",
            "in_transit",
            f"units / {demand_days} AS daily_demand",
            f"units / {demand_days} * lead_days AS lead_demand",
            "greatest(max_level - available - in_transit, 0) AS order_quantity",
        )
    )


def stock_transfer_plan(
    spark: SparkSession, data_dir: str, *, as_of: date = END_DATE
) -> DataFrame:
    """Plan transfers between active stores, filling the largest shortfall from the largest surplus first.

    Shortfalls and surpluses each get a running total per article. Each interval between consecutive totals maps
    to one source and one destination store, so matching only needs a sort per article and avoids a self-join.
    """
    dataset = Dataset(spark, data_dir)
    imbalances = (
        get_latest_snapshots(dataset.raw(SNAPSHOTS), as_of, "in_transit", "min_level")
        .join(dataset.raw(STORES).where("is_active = 1"), "store_id", "left_semi")
        .withColumn("gives", F.expr("available > min_level"))
        .withColumn(
            "units",
            F.expr(
                "IF(gives, available - min_level, min_level - available - in_transit)"
            ),
        )
        .where("units > 0")
    )
    priority_window = Window.partitionBy("article_id").orderBy(
        F.desc("units"), "store_id"
    )
    running_totals = {
        is_source: F.sum(F.when(F.col("gives") == is_source, F.col("units"))).over(
            priority_window
        )
        for is_source in (True, False)
    }
    boundaries = imbalances.withColumn(
        "ends_at",
        F.when(F.col("gives"), running_totals[True]).otherwise(running_totals[False]),
    )

    reverse_window = Window.partitionBy("article_id").orderBy(
        F.desc("ends_at"), "gives"
    )
    return boundaries.select(
        "article_id",
        F.last(F.expr("IF(gives, store_id, NULL)"), ignorenulls=True)
        .over(reverse_window)
        .alias("from_store_id"),
        F.last(F.expr("IF(gives, NULL, store_id)"), ignorenulls=True)
        .over(reverse_window)
        .alias("to_store_id"),
        (F.col("ends_at") - F.lead("ends_at", default=0).over(reverse_window)).alias(
            "units"
        ),
    ).where("units > 0 AND from_store_id IS NOT NULL AND to_store_id IS NOT NULL")


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report article count, revenue, returns, stockouts, lead time and quality score for each active provider.

    Facts are attributed to the article's provider. Each fact table is pre-aggregated by article before the
    tables are combined, to avoid join fan-out.
    """
    dataset = Dataset(spark, data_dir)
    agg_specs = [
        (
            dataset.merged(SALES),
            [
                F.sum("quantity").alias("units_sold"),
                total_net_amount().alias("revenue"),
            ],
        ),
        (dataset.raw(RETURNS), [F.sum("quantity").alias("units_returned")]),
        (
            dataset.raw(SNAPSHOTS),
            [
                F.count("*").alias("snapshot_count"),
                F.count_if(is_out_of_stock()).alias("stockout_count"),
            ],
        ),
        (dataset.raw(ARTICLES), [F.min("provider_id").alias("provider_id")]),
    ]
    measures = [
        "units_sold",
        "revenue",
        "units_returned",
        "snapshot_count",
        "stockout_count",
    ]
    provider_totals = (
        union_all(df.groupBy("article_id").agg(*aggs) for df, aggs in agg_specs)
        .groupBy("article_id")
        .agg(F.min("provider_id").alias("provider_id"), *sum_columns(*measures))
        .groupBy("provider_id")
        .agg(F.count("*").alias("article_count"), *sum_columns(*measures))
    )
    active_providers = (
        dataset.merged(PROVIDERS)
        .where("is_active = 1")
        .select("provider_id", "lead_days", "quality_score")
    )
    scorecard = fill_nulls_with_zero(
        active_providers.join(provider_totals, "provider_id", "left"),
        "article_count",
        *measures,
    )
    return cast_to_double(scorecard, "revenue").withColumns(
        {
            "return_rate": divide_if_positive("units_returned", "units_sold"),
            "stockout_rate": safe_divide("stockout_count", "snapshot_count"),
        }
    )
