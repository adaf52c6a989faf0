"""Score and segment members by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    days_between,
    safe_divide,
    sum_columns,
    total_net_amount,
)
from tillhouse.model import START_DATE, END_DATE, MEMBERS, SALES
from tillhouse.operators.frames import (
    explode_records,
    cast_to_double,
    fill_nulls_with_zero,
)
from tillhouse.operators.ordered import with_row_number, ntile_from_rank
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.folders import materialize

MEASURES_BY_SCORE = {
    "r_score": "last_sold_on",
    "f_score": "frequency",
    "m_score": "monetary",
}
SCORE_LEVELS = 5
NO_PURCHASE = "no_purchase"


def rfm_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = START_DATE,
    end: date = END_DATE,
) -> DataFrame:
    """Score every member from 1 to 5 on recency, frequency and monetary value. Non-buyers get null scores.

    A score is the buyer's quintile among all buyers in the period, 5 being the best; ties are broken by member id.
    Recency is derived from sales, because the last purchase dates in the members table are stale.
    """
    scored_df = _score_all_members(Dataset(spark, data_dir), start, end)
    recency = days_between("last_sold_on", end).alias("recency_days")
    return cast_to_double(
        fill_nulls_with_zero(scored_df, "frequency", "monetary"), "monetary"
    ).select("member_id", recency, "frequency", "monetary", *MEASURES_BY_SCORE)


def rfm_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = START_DATE,
    end: date = END_DATE,
) -> DataFrame:
    """Group members into RFM segments and report each segment's share of members and revenue.

    Segments are used for campaign targeting. Champions score 4 or more on all three measures, and loyal members on
    frequency. Of the rest, those with a recency score of 2 or less are at risk if their frequency score is 3 and
    lost if it is lower. All other buyers are regular.
    """
    segments_df = (
        _score_all_members(Dataset(spark, data_dir), start, end)
        .withColumnRenamed("monetary", "revenue")
        .groupBy(rfm_segment().alias("segment"))
        .agg(F.count("*").alias("member_count"), *sum_columns("revenue"))
    )
    # There are at most six segments, so it is safe to collect them into one row with the grand totals.
    totals_df = segments_df.agg(
        F.collect_list(F.struct("*")).alias("segments"),
        F.sum("member_count").alias("all_members"),
        F.sum("revenue").alias("all_revenue"),
    )
    return totals_df.select(F.inline("segments"), "all_members", "all_revenue").select(
        "segment",
        "member_count",
        F.col("revenue").cast("double"),
        safe_divide("member_count", "all_members").alias("member_share"),
        safe_divide("revenue", "all_revenue").alias("revenue_share"),
    )


def rfm_segment_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    from_year: int = START_DATE.year,
    to_year: int = END_DATE.year,
) -> DataFrame:
    """Count member transitions between segments from one year to another, scoring each year independently.

    Segments are rank-based, so their sizes barely change. Transitions show whether high-value members are retained.
    """
    dataset = Dataset(spark, data_dir)
    years = {"from_segment": from_year, "to_segment": to_year}
    sales_df = (
        dataset.merged(SALES)
        .withColumn("year", F.year("sold_on"))
        .where(F.col("year").isin(from_year, to_year))
    )
    buyer_segments_df = (
        score_buyers(purchase_totals(sales_df, dataset.ids(MEMBERS), "year"), "year")
        .groupBy("member_id")
        .agg(
            *[
                F.max(F.when(F.col("year") == year, rfm_segment())).alias(name)
                for name, year in years.items()
            ]
        )
    )
    member_segments_df = (
        dataset.ids(MEMBERS)
        .join(buyer_segments_df, "member_id", "left")
        .fillna(NO_PURCHASE)
    )
    transitions_df = member_segments_df.groupBy(*years).agg(
        F.count("*").alias("member_count")
    )
    from_segment_total = F.sum("member_count").over(Window.partitionBy("from_segment"))
    return transitions_df.withColumn(
        "share_of_from", safe_divide("member_count", from_segment_total)
    )


def purchase_totals(
    sales_df: DataFrame, members_df: DataFrame, *group_by: str
) -> DataFrame:
    """Compute `last_sold_on`, `frequency` and exact `monetary` for each buyer in `members_df`, per `group_by` group.

    Sales are aggregated before the join to members, so the skewed house card key is reduced to one row per group.
    """
    totals_df = sales_df.groupBy("member_id", *group_by).agg(
        F.max("sold_on").alias("last_sold_on"),
        F.count("*").alias("frequency"),
        total_net_amount().alias("monetary"),
    )
    return totals_df.where("member_id IS NOT NULL").join(
        members_df, "member_id", "left_semi"
    )


def score_buyers(totals_df: DataFrame, *group_by: str) -> DataFrame:
    """Add RFM scores to `purchase_totals` output: exact quintiles within `group_by`, ties broken by member id.

    Each buyer is unpivoted to one row per score with only that score's measure, so one distributed sort ranks all three.
    """
    measures = list(MEASURES_BY_SCORE.values())
    unpivot_expr = explode_records(
        {
            "score": score,
            **{name: F.when(F.lit(name == measure), F.col(name)) for name in measures},
        }
        for score, measure in MEASURES_BY_SCORE.items()
    )
    # Materialize because the sort reads its input twice, first to sample range partition boundaries.
    unpivoted_df = materialize(totals_df).select("member_id", *group_by, unpivot_expr)
    ranked_df = with_row_number(
        unpivoted_df, [*measures, "member_id"], by=[*group_by, "score"]
    )
    scored_df = ranked_df.withColumn(
        "level", ntile_from_rank(F.col("position"), F.col("total_rows"), SCORE_LEVELS)
    )
    return scored_df.groupBy("member_id", *group_by).agg(
        *[F.max(name).alias(name) for name in measures],
        *[
            F.expr(f"max(level) FILTER (WHERE score = '{score}') AS {score}")
            for score in MEASURES_BY_SCORE
        ],
    )


def rfm_segment() -> Column:
    """Return an expression that maps a member's RFM scores to a segment name."""
    return (
        F.when(F.isnull("r_score"), NO_PURCHASE)
        .when(F.expr("r_score >= 4 AND f_score >= 4 AND m_score >= 4"), "champion")
        .when(F.expr("f_score >= 4"), "loyal")
        .when(F.expr("r_score <= 2 AND f_score >= 3"), "at_risk")
        .when(F.expr("r_score <= 2"), "lost")
        .otherwise("regular")
    )


def _score_all_members(dataset: Dataset, start: date, end: date) -> DataFrame:
    members_df = dataset.ids(MEMBERS)
    sales_df = dataset.merged_between(SALES, start, end)
    return members_df.join(
        score_buyers(purchase_totals(sales_df, members_df)), "member_id", "left"
    )
