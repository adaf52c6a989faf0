"""Member activity reports: cohort retention, demographic breakdowns and distinct buyer counts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    month_of,
    safe_divide,
    sales_totals,
    sum_columns,
)
from tillhouse.model import START_DATE, END_DATE, MEMBERS, SALES
from tillhouse.operators.frames import (
    explode_records,
    cast_to_double,
    fill_nulls_with_zero,
)
from tillhouse.operators.profile import SKETCH_BITS
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.lake import Lake

PROFILE_COLUMNS = ("gender", "age_band", "preferred_channel", "city_id")
PROFILE_BREAKDOWNS = {
    "gender": ("gender",),
    "age_band": ("age_band",),
    "gender_age": ("gender", "age_band"),
    "preferred_channel": ("preferred_channel",),
    "city": ("city_id",),
}
# Grains of the store and month cube, indexed by grouping id.
GRAINS = ("store_month", "store", "month", "total")


def member_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = START_DATE,
    end: date = END_DATE
) -> DataFrame:
    """Compute purchase retention for each monthly registration cohort, from its registration month onward.

    Comparing cohorts at the same month offset shows whether newer members are retained as well as earlier ones.
    """
    dataset = Dataset(spark, data_dir)
    registered_df = dataset.raw(MEMBERS).where(
        F.col("registered_on").between(start, end)
    )
    members_df = registered_df.select(
        "member_id", month_of("registered_on").alias("cohort_month")
    )
    activity_df = (
        dataset.merged_between(SALES, start.replace(day=1), end)
        .groupBy("member_id", month_of("sold_on").alias("sale_month"))
        .agg(*sales_totals())
        .join(members_df, "member_id")
        .groupBy(
            "cohort_month",
            _months_since_joining(F.col("sale_month")).alias("month_offset"),
        )
        .agg(F.count("*").alias("active_members"), *sum_columns("revenue"))
    )
    cohort_grid_df = (
        members_df.groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn(
            "month_offset",
            F.explode(
                F.sequence(F.lit(0), _months_since_joining(month_of(F.lit(end))))
            ),
        )
    )
    cohort_activity_df = cohort_grid_df.join(
        activity_df, ["cohort_month", "month_offset"], "left"
    )
    return fill_nulls_with_zero(cohort_activity_df, "active_members", "revenue").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_members",
        safe_divide("active_members", "cohort_size").alias("retention"),
        F.col("revenue").cast("double"),
    )


def member_profile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate members, buyers and revenue by gender, age band, both combined, preferred channel and city.

    Every breakdown covers all members, so their totals match. Null values form a separate group.
    """
    dataset = Dataset(spark, data_dir)
    member_sales_df = dataset.merged(SALES).groupBy("member_id").agg(*sales_totals())
    grouping_keys = explode_records(
        {"breakdown": name}
        | {
            column: F.when(F.lit(column in dimensions), F.col(column))
            for column in PROFILE_COLUMNS
        }
        for name, dimensions in PROFILE_BREAKDOWNS.items()
    )
    report_df = (
        dataset.raw(MEMBERS)
        .join(member_sales_df, "member_id", "left")
        .select(grouping_keys, "sale_count", "revenue")
        .groupBy("breakdown", *PROFILE_COLUMNS)
        .agg(
            F.count("*").alias("member_count"),
            F.count("sale_count").alias("buyer_count"),
            *sum_columns("sale_count", "revenue"),
        )
    )
    return cast_to_double(report_df, "revenue").withColumn(
        "revenue_per_buyer", safe_divide("revenue", "buyer_count")
    )


def approx_distinct_members(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers by store, month, both and overall, from one stored HLL sketch per store and month.

    Distinct counts aren't additive, but sketches can be merged, so rollups don't need to rescan the sales.
    """
    sketches_df = (
        Dataset(spark, data_dir)
        .raw(SALES)
        .where("member_id IS NOT NULL")
        .groupBy("store_id", month_of("sold_on").alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("member_id", SKETCH_BITS).alias("members"),
        )
    )
    return roll_up_buyers(
        Lake.at(spark, lake_dir).table("gold", "buyer_sketches").replace(sketches_df)
    )


def roll_up_buyers(sketches_df: DataFrame) -> DataFrame:
    """Merge the stored HLL sketches, or any subset of them, into buyer estimates at all four grains."""
    cube_df = sketches_df.cube("store_id", "month_start").agg(
        F.get(F.lit(list(GRAINS)), F.grouping_id().cast("int")).alias("grain"),
        *sum_columns("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("members")).alias("approx_members"),
    )
    return cube_df.select(
        "grain", "store_id", "month_start", "row_count", "approx_members"
    )


def _months_since_joining(month: Column) -> Column:
    return F.months_between(month, "cohort_month").cast("int")
