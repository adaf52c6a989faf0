"""Gold reporting marts, partitioned by month.

By default a run overwrites the whole mart. If `months` is given, it overwrites only the partitions for those dates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    net_amount,
    is_accepted_return,
    is_out_of_stock,
    month_of,
    sales_totals,
    sum_columns,
)
from tillhouse.model import (
    ARTICLES,
    CATEGORY_LEVELS,
    MEMBERS,
    PROVIDERS,
    RETURNS,
    SALES,
    SNAPSHOTS,
    STORES,
)
from tillhouse.operators.frames import union_all, cast_to_double
from tillhouse.operators.joins import lookup
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.folders import materialize
from tillhouse.sources.lake import WriteDistribution, Lake, LakeTable


def gold_store_month_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Publish sales, return and stock-out metrics per store and month.

    Each fact is attributed to its own store and month, so a refund reduces net revenue in the month of the return.
    Rejected returns are excluded. The fact tables are aggregated separately to avoid join fan-out.
    Overwrites the whole mart, or only the partitions for the dates in `months`.
    """
    dataset = Dataset(spark, data_dir)

    def group_by_store_month(df: DataFrame, date_column: str) -> GroupedData:
        return df.groupBy(month_of(date_column).alias("month_start"), "store_id")

    sales_df = group_by_store_month(dataset.merged(SALES), "sold_on").agg(
        *sales_totals()
    )
    returns_df = group_by_store_month(
        dataset.raw(RETURNS).where(is_accepted_return()), "returned_on"
    ).agg(F.count("*").alias("return_count"), F.sum("refund_amount").alias("refunds"))
    stock_df = group_by_store_month(dataset.raw(SNAPSHOTS), "snapshot_on").agg(
        F.count("*").alias("snapshot_count"),
        F.count_if(is_out_of_stock()).alias("stockout_count"),
    )
    mart_df = (
        union_all([sales_df, returns_df, stock_df])
        .groupBy("month_start", "store_id")
        .agg(
            *sum_columns("sale_count", "units", "revenue", "return_count", "refunds"),
            F.expr(
                "coalesce(sum(revenue), 0) - coalesce(sum(refunds), 0) AS net_revenue"
            ),
            *sum_columns("snapshot_count", "stockout_count"),
        )
    )
    gold_table = Lake.at(spark, lake_dir).table(
        "gold", "store_months", "month_start", gather=WriteDistribution.WHOLE
    )
    return _publish(
        gold_table, cast_to_double(mart_df, "revenue", "refunds", "net_revenue"), months
    )


def sales_star_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Publish sales enriched with article, provider, store and member attributes.

    Sales with unmatched foreign keys are kept with null attributes, so totals over the mart are complete.
    Overwrites the whole mart, or only the partitions for the dates in `months`.
    """
    mart_df = build_star_mart(Dataset(spark, data_dir)).withColumn(
        "sale_month", month_of("sold_on")
    )
    gold_table = Lake.at(spark, lake_dir).table("gold", "sales_star", "sale_month")
    return _publish(gold_table, mart_df, months).drop("sale_month")


def build_star_mart(dataset: Dataset) -> DataFrame:
    """Join sales to their dimensions. Providers are joined to articles first to save a join on the fact table."""
    providers_df = dataset.merged(PROVIDERS).selectExpr(
        "provider_id", "country AS provider_country", "true AS has_provider"
    )
    articles_df = dataset.merged(ARTICLES).select(
        "article_id", *CATEGORY_LEVELS, "provider_id"
    )
    dimensions = {
        "article_id": materialize(
            lookup(articles_df, providers_df, "provider_id", spread_by="article_id")
        ),
        "store_id": dataset.raw(STORES).selectExpr(
            "store_id", "store_type", "city_id AS store_city_id"
        ),
        "member_id": dataset.raw(MEMBERS).selectExpr(
            "member_id", "gender", "age_band", "true AS has_member"
        ),
    }
    sales_df = dataset.merged(SALES)
    for join_key, dimension_df in dimensions.items():
        sales_df = lookup(
            sales_df,
            dimension_df,
            join_key,
            spread_by="sale_id",
            like=dataset.raw(SALES),
        )
    # An unknown article and a known article with an unknown provider are mutually exclusive, so one check covers both.
    unmatched_conditions = [
        "has_provider IS NULL",
        "store_city_id IS NULL",
        "member_id IS NOT NULL AND has_member IS NULL",
    ]
    return sales_df.select(
        "sale_id",
        "sold_on",
        "article_id",
        "store_id",
        "member_id",
        "quantity",
        net_amount().cast("double").alias("amount"),
        *CATEGORY_LEVELS,
        "provider_id",
        "provider_country",
        "store_type",
        "store_city_id",
        "gender",
        "age_band",
        F.expr(
            " + ".join(f"int({condition})" for condition in unmatched_conditions)
        ).alias("unknown_references"),
    )


def _publish(
    gold_table: LakeTable, mart_df: DataFrame, months: Sequence[date] | None
) -> DataFrame:
    if months is None:
        return gold_table.replace(mart_df)
    month_starts = {day.replace(day=1) for day in months}
    return gold_table.replace_folders(
        materialize(
            mart_df.where(F.col(gold_table.partition_by[0]).isin(*month_starts))
        ),
        month_starts,
    )
