"""Sales aggregates by category hierarchy, channel and calendar period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    month_of,
    safe_divide,
    sales_totals,
    sum_columns,
    total_discount,
)
from tillhouse.functions.text import hour_of_day
from tillhouse.model import (
    ARTICLES,
    CATEGORY_LEVELS,
    START_DATE,
    END_DATE,
    SALES,
    STORES,
)
from tillhouse.operators.frames import cast_to_double, fill_nulls_with_zero
from tillhouse.operators.ids import WORD, bitmask_agg, with_word_index
from tillhouse.sources.dataset import Dataset

# 52 weeks, so that year-over-year comparisons fall on the same weekday.
YEAR_DAYS = 364


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales over the three category levels, with subtotals and each node's share of its parent's revenue.

    Sales of unknown articles fall under a null category at each level, so children always sum to their parent.
    """
    data = Dataset(spark, data_dir)
    article_totals = data.merged(SALES).groupBy("article_id").agg(*sales_totals())
    category_totals = (
        article_totals.join(data.merged(ARTICLES), "article_id", "left")
        .rollup(*CATEGORY_LEVELS)
        .agg(
            (len(CATEGORY_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
            *sum_columns("sale_count", "units", "revenue"),
            F.count("*").alias("article_count"),
        )
    )
    parent_keys = [
        F.when(F.col("depth") > depth, F.col(level))
        for depth, level in enumerate(CATEGORY_LEVELS[:-1], 1)
    ]
    parent_revenue = F.sum("revenue").over(Window.partitionBy("depth", *parent_keys))
    return category_totals.select(
        "depth",
        *CATEGORY_LEVELS,
        "sale_count",
        "units",
        F.col("revenue").cast("double"),
        "article_count",
        F.when(F.col("depth") > 0, safe_divide("revenue", parent_revenue)).alias(
            "parent_share"
        ),
    )


def channel_payment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and discounts by channel and payment type, with all subtotals and distinct member counts.

    Sales are pre-aggregated with member ids as bitmasks, so the cube expands only the aggregated rows.
    """
    dimensions = ["channel", "payment_type"]
    measures = ["sale_count", "units", "revenue", "discount_given"]
    cube = (
        with_word_index(Dataset(spark, data_dir).merged(SALES), "member_id")
        .groupBy(WORD, *dimensions)
        .agg(
            *sales_totals(),
            total_discount().alias("discount_given"),
            bitmask_agg("member_id").alias("members"),
        )
        .groupingSets(
            [[WORD, *dimensions], [WORD, "channel"], [WORD, "payment_type"], [WORD]],
            WORD,
            *dimensions,
        )
        .agg(
            F.expr("grouping(channel) = 1 AS all_channels"),
            F.expr("grouping(payment_type) = 1 AS all_payments"),
            *sum_columns(*measures),
            F.expr("bit_count(bit_or(members)) AS member_count"),
        )
        .groupBy("all_channels", "all_payments", *dimensions)
        .agg(*sum_columns(*measures, "member_count"))
    )
    return cast_to_double(cube, "revenue", "discount_given")


def store_sales_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = START_DATE,
    end: date = END_DATE
) -> DataFrame:
    """Report daily revenue per store, with a seven-day moving average, month-to-date total and prior-year value.

    Days without sales are zero-filled so that averages and charts don't skip them. The prior-year value uses a
    364-day lag, which falls on the same weekday.
    """
    store_window = Window.partitionBy("store_id").orderBy("sale_day")
    rolling_7d_window = store_window.rowsBetween(-6, 0)
    month_to_date_window = Window.partitionBy("store_id", month_of("sale_day")).orderBy(
        "sale_day"
    )
    report = aggregate_daily_store_sales(
        Dataset(spark, data_dir), start, end
    ).withColumns(
        {
            "mean_7d": safe_divide(
                F.sum("revenue").over(rolling_7d_window),
                F.count("*").over(rolling_7d_window),
            ),
            "month_to_date": F.sum("revenue").over(month_to_date_window),
            "revenue_year_ago": F.lag("revenue", YEAR_DAYS).over(store_window),
        }
    )
    return cast_to_double(report, "revenue", "month_to_date", "revenue_year_ago")


def aggregate_daily_store_sales(data: Dataset, start: date, end: date) -> DataFrame:
    """Return `sale_count` and exact `revenue` per known store and `sale_day`, zero-filling days without sales."""
    keys = ["store_id", "sale_day"]
    sales = data.merged_between(SALES, start, end).withColumnRenamed(
        "sold_on", "sale_day"
    )
    calendar = data.ids(STORES).withColumn(
        "sale_day", F.explode(F.sequence(F.lit(start), F.lit(end)))
    )
    daily_sales = calendar.join(sales.groupBy(*keys).agg(*sales_totals()), keys, "left")
    return fill_nulls_with_zero(daily_sales.drop("units"), "sale_count", "revenue")


def sales_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by store, weekday (1 is Monday) and hour. The hour is null for sales without a valid time."""
    hourly_sales = (
        Dataset(spark, data_dir)
        .merged(SALES)
        .withColumns(
            {
                "day_of_week": F.weekday("sold_on") + 1,
                "hour_of_day": hour_of_day(F.col("sold_at")),
            }
        )
        .groupBy("store_id", "day_of_week", "hour_of_day")
        .agg(*sales_totals())
    )
    store_sales = F.sum("sale_count").over(Window.partitionBy("store_id"))
    return cast_to_double(hourly_sales, "revenue").withColumn(
        "store_share", safe_divide("sale_count", store_sales)
    )
