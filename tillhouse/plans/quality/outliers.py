"""Robust, quantile-based outlier bounds for prices and amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import net_amount
from tillhouse.model import SALES
from tillhouse.operators.frames import cast_to_double
from tillhouse.operators.joins import lookup
from tillhouse.operators.quantiles import compute_exact_quantiles
from tillhouse.operators.skew import HotKeys
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.folders import materialize

PERCENTILES = (25, 50, 75, 99)
# The relative rank error of an estimate is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def price_outliers(
    spark: SparkSession, data_dir: str, *, fence_widths: int = 3
) -> DataFrame:
    """Find sales priced more than `fence_widths` interquartile ranges outside their article's quartiles.

    A fixed range can't detect a price that is wrong for a specific article. Unlike the mean and standard
    deviation, quartiles are robust to outliers. They are computed exactly.
    """
    sales = materialize(
        Dataset(spark, data_dir)
        .merged(SALES)
        .select("sale_id", "article_id", "unit_price")
    )
    quartiles = compute_exact_quantiles(
        sales, HotKeys.find(sales, ["article_id"]), "unit_price", q1=0.25, q3=0.75
    )
    margin = F.expr("q3 - q1") * fence_widths
    fences = quartiles.select(
        "article_id",
        (F.col("q1") - margin).alias("lower_fence"),
        (F.col("q3") + margin).alias("upper_fence"),
    )
    outliers = (
        lookup(
            sales, materialize(fences), "article_id", spread_by="sale_id", how="inner"
        )
        .where("unit_price NOT BETWEEN lower_fence AND upper_fence")
        .withColumn(
            "outlier_side", F.expr("IF(unit_price < lower_fence, 'low', 'high')")
        )
        .select(*sales.columns, "lower_fence", "upper_fence", "outlier_side")
    )
    return cast_to_double(outliers, "lower_fence", "upper_fence")


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of sale amounts per store and overall (null `store_id`).

    This is a cheap way to set outlier thresholds: each task keeps a small sketch, and no full sort is needed.
    """
    fractions = [percentile / 100 for percentile in PERCENTILES]
    amounts = (
        Dataset(spark, data_dir)
        .merged(SALES)
        .select("store_id", net_amount().cast("double").alias("amount"))
    )
    estimates = amounts.rollup("store_id").agg(
        F.count("*").alias("sale_count"),
        F.percentile_approx("amount", fractions, PERCENTILE_ACCURACY).alias("at"),
    )
    return estimates.select(
        "store_id",
        "sale_count",
        *[
            F.col("at")[i].alias(f"p{percentile}")
            for i, percentile in enumerate(PERCENTILES)
        ],
    )
