"""Member clustering and churn prediction."""

from datetime import date, timedelta
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import days_between
from tillhouse.learning.evaluation import publish_predictions, risk_quality
from tillhouse.learning.models import fit_logistic
from tillhouse.model import START_DATE, END_DATE, MEMBERS, SALES
from tillhouse.plans.members.rfm import purchase_totals
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.folders import materialize

CHURN_FEATURES = {
    "recency": "ln(1 + recency_days)",
    "recency_in_quarters": "recency_days / 91",
    "tenure": "ln(1 + tenure_days)",
    "visits": "ln(visits)",
    "visits_in_half_year": "ln(1 + visits_180d)",
    "visits_in_quarter": "ln(1 + visits_90d)",
    "visits_missed": "ln(1 + recency_days * visits / (tenure_days - recency_days + 30))",
    "came_only_once": "visits = 1",
}


def member_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 5,
    start: date = START_DATE,
    end: date = END_DATE,
    seed: int = 42,
) -> DataFrame:
    """Cluster buyers with k-means on log-transformed, standardised recency, frequency and spend.

    Unlike the RFM segments, the clusters do not use fixed thresholds. The log transform keeps outliers,
    such as the house card, from dominating the scale.
    """
    dataset = Dataset(spark, data_dir)
    member_totals = purchase_totals(
        dataset.merged_between(SALES, start, end), dataset.ids(MEMBERS)
    )
    rfm_cols = {
        "log_recency": days_between("last_sold_on", end),
        "log_frequency": F.col("frequency"),
        "log_monetary": F.greatest("monetary", F.lit(0)),
    }
    buyers = materialize(
        member_totals.select(
            "member_id",
            *[F.log1p(column).alias(name) for name, column in rfm_cols.items()],
        )
    )
    buyer_count, *feature_stats = buyers.agg(
        F.count("*"), *[F.array(F.avg(name), F.stddev_pop(name)) for name in rfm_cols]
    ).first()
    if buyer_count == 0:
        return buyers.withColumn("cluster_id", F.lit(0))

    standardised_cols = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(rfm_cols, feature_stats)
    ]
    features_df = buyers.withColumn(
        "features", array_to_vector(F.array(*standardised_cols))
    )
    # Unlike the default solver, the row solver handles fewer distinct points than clusters.
    model = KMeans(
        k=clusters,
        seed=seed,
        maxIter=50,
        tol=0.01,
        solver="row",
        predictionCol="cluster_id",
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def member_churn_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    start: date = START_DATE,
    as_of: date = date(2024, 9, 30),
    horizon_days: int = 92,
    training_periods: int = 4,
) -> DataFrame:
    """Predict each buyer's probability of making no purchase in the `horizon_days` after `as_of`.

    Training examples are built at the start of each of the previous `training_periods` periods (four quarters by
    default), whose labels are known by `as_of`. This limits the labelled rows, not the history used for features.
    """
    dataset = Dataset(spark, data_dir)
    cutoffs = [
        as_of - timedelta(horizon_days * periods_back)
        for periods_back in range(training_periods + 1)
    ]
    visits = (
        dataset.merged_between(SALES, start, as_of + timedelta(horizon_days))
        .where("member_id IS NOT NULL")
        .groupBy("member_id")
        # The set size is bounded by the number of days in the date range.
        .agg(F.collect_set("sold_on").alias("days"))
        .join(dataset.ids(MEMBERS), "member_id", "left_semi")
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .withColumn("day", F.explode("days"))
        .withColumn("age", days_between("day", "cutoff"))
    )
    features_df = materialize(
        visits.groupBy("member_id", "cutoff")
        .agg(
            F.expr("min(age) FILTER (WHERE age >= 0) AS recency_days"),
            F.expr("max(age) AS tenure_days"),
            F.expr("count_if(age >= 0) AS visits"),
            F.expr("count_if(age BETWEEN 0 AND 179) AS visits_180d"),
            F.expr("count_if(age BETWEEN 0 AND 89) AS visits_90d"),
            F.expr(f"count_if(-age BETWEEN 1 AND {horizon_days}) = 0 AS churned"),
        )
        .where("visits > 0")
    )
    risk = fit_logistic(
        features_df.where(F.col("cutoff") < as_of), CHURN_FEATURES, "churned"
    )
    inference_df = features_df.where(F.col("cutoff") == as_of)
    predictions = inference_df.select(
        "member_id", "recency_days", "churned", risk.alias("risk")
    )
    return publish_predictions(
        predictions,
        "member_churn_risk",
        partial(risk_quality, outcome="churned"),
        lake_dir,
    )
