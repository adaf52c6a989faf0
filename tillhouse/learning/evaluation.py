"""Evaluation of predictions against actual outcomes, and publishing of predictions and metrics."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import create_report_df
from tillhouse.sources.lake import Lake

log = logging.getLogger(__name__)

RISK_BINS = 2_000

Metrics = Mapping[str, float | None]


def publish_predictions(
    predictions: DataFrame,
    model_name: str,
    compute_metrics: Callable[[DataFrame], Metrics],
    lake_dir: str | None,
) -> DataFrame:
    """Write predictions to the gold zone and return the stored table. Log metrics and append them to the audit zone."""
    lake = Lake.at(predictions.sparkSession, lake_dir)
    stored_df = lake.table("gold", model_name).replace(predictions)
    metrics = compute_metrics(stored_df)
    log.info("Quality of %s: %s", model_name, metrics)
    metrics_df = create_report_df(
        lake.spark, metrics.items(), "figure string, value double"
    ).coalesce(1)
    lake.table("audit", "model_quality", "model").folder(model_name).append(
        metrics_df.withColumn("recorded_at", F.now())
    )
    return stored_df


def risk_quality(scored: DataFrame, outcome: str) -> Metrics:
    """Compute ROC AUC, mean `risk` and the observed positive rate over rows with a non-null `outcome`.

    AUC is approximated from a fine-grained histogram of the scores to avoid a global sort.
    """
    bins = (
        scored.dropna(subset=outcome)
        .groupBy(F.floor(F.col("risk") * RISK_BINS))
        .agg(F.count_if(outcome), F.count_if(~F.col(outcome)), F.sum("risk"))
    )
    positives = negatives = concordant_pairs = total_risk = 0
    for _, bin_positives, bin_negatives, bin_risk in sorted(bins.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
        total_risk = total_risk + bin_risk
    labelled_count = positives + negatives
    return {
        "auc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        "mean_risk": total_risk / labelled_count if labelled_count else None,
        "true_share": positives / labelled_count if labelled_count else None,
    }
