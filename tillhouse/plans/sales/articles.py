"""Article revenue rankings and discount elasticity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    month_of,
    safe_divide,
    divide_if_positive,
    sales_totals,
    sum_columns,
    total_net_amount,
)
from tillhouse.model import SALES
from tillhouse.operators.ordered import with_sliced_window_columns, running_sum, total
from tillhouse.operators.rules import is_out_of_range
from tillhouse.sources.dataset import Dataset


def article_abc_classes(
    spark: SparkSession, data_dir: str, *, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank the articles with positive revenue and assign ABC classes by cumulative revenue share.

    An article is A if higher-ranked articles total less than `a_percent` of revenue, B below `b_percent`, else C.
    """
    revenues = (
        Dataset(spark, data_dir)
        .merged(SALES)
        .groupBy("article_id")
        .agg(total_net_amount().alias("revenue"))
    )
    ranked = with_sliced_window_columns(
        revenues.where("revenue > 0"),
        [],
        [F.desc("revenue"), "article_id"],
        revenue_rank=running_sum(F.lit(1)),
        so_far=running_sum("revenue"),
        overall=total("revenue"),
    )
    abc_class = (
        F.when(F.expr(f"(so_far - revenue) * 100 < overall * {a_percent}"), "A")
        .when(F.expr(f"(so_far - revenue) * 100 < overall * {b_percent}"), "B")
        .otherwise("C")
    )
    return ranked.select(
        "article_id",
        F.col("revenue").cast("double"),
        "revenue_rank",
        safe_divide("so_far", "overall").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def top_articles_per_store(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """List the `top` articles by revenue for each store and month, with their revenue share.

    The monthly total is included as an extra row that ranks first. This lets each task prune to `top` + 1 rows
    per store and month before the shuffle, so no task has to process all of a store's articles.
    """
    store_month = ["store_id", "month_start"]
    totals = (
        Dataset(spark, data_dir)
        .merged(SALES)
        .groupBy("store_id", month_of("sold_on").alias("month_start"), "article_id")
        .agg(*sales_totals())
        .groupingSets(
            [[*store_month, "article_id"], store_month], *store_month, "article_id"
        )
        .agg(*sum_columns("units", "revenue"))
    )
    rank_window = Window.partitionBy(*store_month).orderBy(
        F.isnotnull("article_id"), F.desc("revenue"), "article_id"
    )
    month_revenue = F.first("revenue").over(
        Window.partitionBy(*store_month).orderBy("place")
    )
    return (
        totals.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top + 1)
        .withColumn("revenue_share", divide_if_positive("revenue", month_revenue))
        .where("place > 1")
        .withColumn("revenue_rank", F.col("place") - 1)
        .selectExpr(
            *store_month,
            "revenue_rank",
            "article_id",
            "units",
            "double(revenue)",
            "revenue_share",
        )
    )


def discount_elasticity(
    spark: SparkSession, data_dir: str, *, min_sales: int = 30
) -> DataFrame:
    """Regress log quantity on log price factor per article. A negative slope means discounts increase units sold.

    The fit is a single aggregation of moments, so a best-seller's rows are never shuffled to one task.
    """
    sales = Dataset(spark, data_dir).merged(SALES)
    moments = (
        sales.where(
            ~is_out_of_range(SALES, "quantity")
            & ~is_out_of_range(SALES, "discount_pct")
        )
        .selectExpr(
            "article_id", "ln(1 - double(discount_pct) / 100) AS x", "ln(quantity) AS y"
        )
        .groupBy("article_id")
        .agg(
            F.count("*").alias("sale_count"),
            F.expr("IF(min(x) < max(x), var_pop(x), NULL) AS x_variance"),
            F.expr("IF(min(y) < max(y), var_pop(y), NULL) AS y_variance"),
            F.expr("covar_pop(x, y) AS covariance"),
            F.expr("avg(x) AS x_mean"),
            F.expr("avg(y) AS y_mean"),
        )
        .where(f"sale_count >= {min_sales} AND x_variance IS NOT NULL")
    )
    return moments.withColumn(
        "elasticity", F.expr("IF(y_variance IS NULL, 0, covariance / x_variance)")
    ).selectExpr(
        "article_id",
        "sale_count",
        "elasticity",
        "y_mean - elasticity * x_mean AS intercept",
        "covariance * covariance / (x_variance * y_variance) AS r_squared",
    )
