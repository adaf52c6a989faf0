"""Feed monitoring: malformed input lines and anomalies in daily store sales volume."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide, sum_columns
from tillhouse.model import START_DATE, END_DATE
from tillhouse.operators.frames import with_columns_no_pushdown
from tillhouse.plans.sales.totals import aggregate_daily_store_sales
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.landing import read_landing_lines, with_defect

# Ratio of the standard deviation to the median absolute deviation (MAD) in a normal distribution.
MAD_SCALE_FACTOR = 1.4826


def landing_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed lines that can't be parsed, by table and first defect, with an example of each.

    This tells upstream producers what to fix. A sudden new defect indicates that a file's layout has changed.
    """
    example = F.min(F.struct("file_id", "line_no"))
    counts = (
        with_defect(read_landing_lines(Dataset(spark, data_dir)))
        .groupBy("target_table", "defect", "file_id")
        .agg(F.count("*").alias("line_count"), F.min("line_no").alias("line_no"))
        .groupBy("target_table", "defect")
        .agg(
            *sum_columns("line_count"),
            F.count("*").alias("file_count"),
            example["file_id"].alias("example_file_id"),
            example["line_no"].alias("example_line_no"),
        )
    )
    total_lines = F.sum("line_count").over(Window.partitionBy("target_table"))
    return counts.withColumn(
        "line_share", safe_divide("line_count", total_lines)
    ).where("defect IS NOT NULL")


def unusual_sales_days(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = START_DATE,
    end: date = END_DATE,
    history_days: int = 28,
    deviations: int = 3,
) -> DataFrame:
    """Detect days on which a store's sales volume is anomalously low or high compared with recent history.

    Row-level checks miss uploads that were lost or replayed under new ids; only the volume reveals them.
    A day is flagged if its count is more than `deviations` standard deviations from the median of the previous
    `history_days` days. The standard deviation is estimated from the MAD, so the first days of an outage don't
    mask later ones. The variance is floored at the median plus one to avoid false positives in low-volume stores.
    """
    history_window = (
        Window.partitionBy("store_id")
        .orderBy("sale_day")
        .rowsBetween(-history_days, -1)
    )
    daily_sales = (
        aggregate_daily_store_sales(Dataset(spark, data_dir), start, end)
        .withColumn("history", F.collect_list("sale_count").over(history_window))
        .where(F.size("history") == history_days)
    )
    daily_sales = with_columns_no_pushdown(
        daily_sales, {"usual_count": _median(F.col("history"), history_days)}
    )

    residual = F.col("sale_count") - F.col("usual_count")
    mad = _median(
        F.transform("history", lambda count: F.abs(count - F.col("usual_count"))),
        history_days,
    )
    robust_stddev = F.greatest(MAD_SCALE_FACTOR * mad, F.sqrt(F.col("usual_count") + 1))
    verdict = (
        F.when(F.col("sale_count") == 0, "missing")
        .when(residual < 0, "low")
        .otherwise("high")
    )
    anomalies = daily_sales.where(F.abs(residual) > deviations * robust_stddev)
    return anomalies.select(
        "store_id", "sale_day", "sale_count", "usual_count", verdict.alias("verdict")
    )


def _median(values: Column, size: int) -> Column:
    sorted_values = F.sort_array(values)
    return (F.get(sorted_values, (size - 1) // 2) + F.get(sorted_values, size // 2)) / 2
