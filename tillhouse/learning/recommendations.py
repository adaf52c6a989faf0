"""Item-to-item article recommendations based on members' purchase sequences.

Two articles are related when members first buy them one after the other. Only adjacent articles in a
member's sequence are paired, so the cost is linear rather than quadratic in the number of purchases, and
members are never cross joined with the full catalogue.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.errors import InvalidOptionError
from tillhouse.learning.evaluation import Metrics, publish_predictions
from tillhouse.model import ARTICLES, START_DATE, END_DATE, MEMBERS, SALES
from tillhouse.operators.frames import repeat_rows, union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import (
    lead_value,
    with_window_columns,
    with_row_number,
    lag_value,
)
from tillhouse.operators.skew import SALT_COLUMN, HotKeys
from tillhouse.session import run_concurrently, estimate_num_partitions
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.folders import materialize

# Pseudo-count added to each article's buyers, so one chance co-occurrence doesn't give a rare article high confidence.
PRIOR_BUYERS = 40


def article_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    start: date = START_DATE,
    train_until: date = date(2024, 9, 30),
    end: date = END_DATE,
    offers: int = 10,
    min_confidence: float = 0.03,
) -> DataFrame:
    """Recommend articles that each buyer hasn't purchased yet, and flag those they purchased later.

    Article B is related to A if the smoothed share of A's buyers who first bought B directly before or after
    A is at least `min_confidence`. Each purchased article adds to the member's score for all related articles.
    Unscored articles follow by popularity, so each member gets `offers` recommendations unless fewer remain.
    """
    if not 0 < min_confidence <= 1:
        raise InvalidOptionError("The confidence must be above 0 and at most 1.")
    purchases = _aggregate_purchases(Dataset(spark, data_dir), start, train_until, end)
    bought = purchases.where("times > 0")
    hot_members = HotKeys.find(bought, ["member_id"])
    candidate_generators = [
        partial(_score_related_articles, bought, hot_members, min_confidence),
        partial(_get_popular_candidates, bought, offers),
    ]
    (related, related_count), (popular, popular_count) = run_concurrently(
        spark, lambda generate: generate(), candidate_generators
    )
    num_partitions = estimate_num_partitions(
        spark, related_count + popular_count + purchases.count()
    )
    candidates = (
        hot_members.gather(
            union_all([related, popular, purchases]), "article_id", num_partitions
        )
        .groupBy("member_id", SALT_COLUMN, "article_id")
        .agg(
            # Round so that floating-point summation order cannot break ties.
            F.expr("round(sum(score), 9) AS score"),
            F.expr("min(popularity_rank) AS popularity_rank"),
            F.expr("count_if(times > 0) = 0 AS is_new"),
            F.expr("count_if(bought_later) > 0 AS bought_later"),
        )
        .where("is_new AND (score IS NOT NULL OR popularity_rank IS NOT NULL)")
    )
    top_offers = _select_top_offers(candidates, offers, "member_id", SALT_COLUMN)
    if hot_members:
        # For hot keys such as a house card, only the top rows of each salt bucket are shuffled to one partition.
        top_offers = _select_top_offers(
            top_offers.repartition(num_partitions, "member_id"), offers, "member_id"
        )
    recommendations = top_offers.select(
        "member_id", "offer_rank", "article_id", "bought_later"
    )
    return publish_predictions(
        recommendations, "article_recommendations", _hit_rate, lake_dir
    )


def _aggregate_purchases(
    dataset: Dataset, start: date, train_until: date, end: date
) -> DataFrame:
    """Compute the training purchase count, first purchase date and `bought_later` flag per known member and article."""
    is_training = F.col("sold_on") <= train_until
    sales = dataset.merged_between(SALES, start, end)
    for parent_table in (MEMBERS, ARTICLES):
        sales = lookup(
            sales,
            dataset.ids(parent_table),
            parent_table.id,
            "sale_id",
            "left_semi",
            like=dataset.raw(SALES),
        )
    hot_members = HotKeys.find(dataset.raw(SALES), ["member_id"])
    salted_sales = hot_members.gather(
        sales,
        "article_id",
        estimate_num_partitions(dataset.spark, dataset.raw(SALES).count()),
    )
    purchases = salted_sales.groupBy("member_id", SALT_COLUMN, "article_id").agg(
        F.count_if(is_training).alias("times"),
        F.min("sold_on").alias("first_on"),
        F.bool_or(~is_training).alias("bought_later"),
    )
    return materialize(purchases.drop(SALT_COLUMN))


def _score_related_articles(
    bought: DataFrame, members: HotKeys, min_confidence: float
) -> tuple[DataFrame, int]:
    """Return one `score` row per member, purchased article and related article, along with the row count."""
    spark = bought.sparkSession
    purchase_count = bought.count()
    num_partitions = estimate_num_partitions(spark, purchase_count)
    num_pair_partitions = estimate_num_partitions(spark, 2 * purchase_count)
    sequences = with_window_columns(
        bought,
        members,
        ["first_on", F.xxhash64("member_id", "article_id"), "article_id"],
        num_partitions,
        before=lag_value("article_id"),
        after=lead_value("article_id"),
    )
    adjacent_pairs = sequences.selectExpr(
        "article_id", "explode(array(before, after)) AS other"
    ).where("other IS NOT NULL")
    pair_counts = (
        adjacent_pairs.repartition(num_pair_partitions, "article_id", "other")
        .groupBy("article_id", "other")
        .count()
    )
    buyer_counts = materialize(
        bought.groupBy("article_id").agg(F.count("*").alias("buyers"))
    )
    # Each buyer adds at most two pairs per article, which bounds the collected list at 2 / min_confidence entries.
    related_articles = materialize(
        lookup(
            pair_counts,
            buyer_counts,
            "article_id",
            "other",
            "inner",
            like=bought,
            tasks=num_pair_partitions,
        )
        .withColumn("confidence", F.expr(f"count / (buyers + {PRIOR_BUYERS})"))
        .where(F.col("confidence") >= min_confidence)
        .groupBy("article_id", "buyers")
        .agg(F.collect_list(F.struct("other", "confidence")).alias("related"))
    )
    scores = (
        lookup(
            bought,
            related_articles,
            "article_id",
            spread_by="member_id",
            how="inner",
            tasks=num_partitions,
        )
        .select("member_id", "times", F.inline("related"))
        .selectExpr(
            "member_id", "other AS article_id", "sqrt(times) * confidence AS score"
        )
    )
    return (
        scores,
        related_articles.selectExpr("coalesce(sum(buyers * size(related)), 0)").first()[
            0
        ],
    )


def _get_popular_candidates(bought: DataFrame, offers: int) -> tuple[DataFrame, int]:
    """Return enough popular articles per member to include `offers` new ones, and an upper bound on the row count."""
    ranking = with_row_number(
        bought.groupBy("article_id").count(), [F.desc("count"), "article_id"]
    )
    candidate_counts = materialize(
        bought.groupBy("member_id").agg((F.count("*") + offers).alias("depth"))
    )
    max_row_count = candidate_counts.selectExpr("coalesce(sum(depth), 0)").first()[0]
    candidate_ranks = repeat_rows(candidate_counts, "depth", "popularity_rank")
    ranked_articles = materialize(
        ranking.selectExpr("position AS popularity_rank", "article_id")
    )
    num_partitions = estimate_num_partitions(bought.sparkSession, max_row_count)
    return (
        lookup(
            candidate_ranks,
            ranked_articles,
            "popularity_rank",
            spread_by="member_id",
            how="inner",
            tasks=num_partitions,
        ),
        max_row_count,
    )


def _select_top_offers(
    candidates: DataFrame, offers: int, *partition_cols: str
) -> DataFrame:
    """Return the top `offers` articles per group, with their `offer_rank`."""
    order_cols = [
        F.desc_nulls_last("score"),
        F.asc_nulls_last("popularity_rank"),
        "article_id",
    ]
    offer_rank = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_cols)
    )
    return candidates.withColumn("offer_rank", offer_rank).where(
        F.col("offer_rank") <= offers
    )


def _hit_rate(offered: DataFrame) -> Metrics:
    member_hits = offered.groupBy("member_id").agg(
        F.bool_or("bought_later").alias("took_an_offer")
    )
    return (
        member_hits.selectExpr("avg(int(took_an_offer)) AS members_with_a_hit")
        .first()
        .asDict()
    )
