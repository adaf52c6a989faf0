"""Weekly demand forecasting per article.

Article-level sales are too noisy to estimate seasonality, so the forecast is top-down. Chain-wide units
are forecast from their recent level and the same weeks a year earlier, then multiplied by each article's
expected share, from a regression on its historical shares. A few large purchases skew the resulting mean
above the median, so a fitted offset is subtracted.

Weeks are indexed from the first forecast week (0), so historical weeks are negative.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import days_between
from tillhouse.learning.evaluation import Metrics, publish_predictions
from tillhouse.learning.models import fit_linear_no_intercept
from tillhouse.model import SALES
from tillhouse.operators.rules import is_out_of_range
from tillhouse.session import estimate_num_partitions
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.folders import materialize

BASELINE_WEEKS = 8
LOOKBACK_WEEKS = (4, 8, 16, 52)
WEEKS_PER_YEAR = 52
# Candidate offsets, in units, to subtract from mean weekly demand to estimate the median.
MEDIAN_OFFSETS = (0.0, 0.5, 1.0, 1.5, 2.0, 3.0, 5.0, 8.0, 13.0)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    start: date = date(2023, 1, 2),
    first_week: date = date(2024, 12, 2),
    weeks: int = 4,
) -> DataFrame:
    """Forecast units per article for `weeks` weeks from `first_week`, alongside a baseline and actual sales.

    Trains on all sales from `start` until `first_week`, treating each earlier window of `weeks` weeks as a forecast
    with known actuals. Records the mean absolute error of both the forecast and the baseline (the trailing
    eight-week mean) to show whether the model outperforms it.
    """
    dataset = Dataset(spark, data_dir)
    weekly_sales = materialize(
        dataset.merged_between(SALES, start, first_week + timedelta(7 * weeks - 1))
        .where(~is_out_of_range(SALES, "quantity"))
        .withColumn(
            "week", F.floor(days_between(first_week, "sold_on") / 7).cast("int")
        )
        .repartition(
            estimate_num_partitions(spark, dataset.raw(SALES).count()),
            "article_id",
            "week",
        )
        .groupBy("article_id", "week")
        .agg(F.sum("quantity").alias("units"))
    )
    chain_units = dict(
        weekly_sales.where("week < 0").groupBy("week").sum("units").collect()
    )
    chain_units |= dict(enumerate(forecast_chain(chain_units, weeks)))
    chain_units_map = F.expr(
        f"map({', '.join(f'{week}, {units}D' for week, units in chain_units.items())})"
    )

    article_features = materialize(
        _build_origin_features(
            forecast_origins(start, first_week, weeks),
            weekly_sales,
            chain_units_map,
            weeks,
        )
    )
    mean_forecast = (
        article_features.withColumn(
            "share", _predict_share(article_features.where("origin < 0"))
        )
        .select("*", F.posexplode("next_units").alias("ahead", "actual_units"))
        .withColumn(
            "mean_units",
            F.col("share")
            * F.try_element_at(chain_units_map, F.expr("origin + ahead")),
        )
    )
    forecast = mean_forecast.where("origin = 0").select(
        "article_id",
        F.date_add(F.lit(first_week), 7 * F.col("ahead")).alias("week_start"),
        "actual_units",
        "baseline_units",
        _estimate_median_units(mean_forecast.where("origin < 0")).alias(
            "forecast_units"
        ),
    )
    return publish_predictions(
        forecast, "demand_forecast", _compute_error_metrics, lake_dir
    )


def forecast_origins(start: date, first_week: date, weeks: int) -> range:
    """Return rolling forecast origins: week 0, then back in steps of `weeks` while history since `start` remains."""
    return range(0, min((start - first_week).days // 7, -1), -weeks)


def forecast_chain(units_by_week: Mapping[int, int], weeks: int) -> list[float]:
    """Forecast chain-wide units from week 0 as the recent mean scaled by the prior year's seasonal factors.

    A single week's factor is noisy, so it is shrunk halfway towards the mean factor over the forecast horizon.
    """

    def trailing_mean(week: int) -> float:
        return fmean(
            units_by_week.get(past_week, 0)
            for past_week in range(week - BASELINE_WEEKS, week)
        )

    def seasonal_factor(week: int) -> float:
        required_weeks = [
            *range(-WEEKS_PER_YEAR - BASELINE_WEEKS, -WEEKS_PER_YEAR),
            week - WEEKS_PER_YEAR,
        ]
        if any(past_week not in units_by_week for past_week in required_weeks):
            return 1.0
        return units_by_week[week - WEEKS_PER_YEAR] / trailing_mean(-WEEKS_PER_YEAR)

    factors = [seasonal_factor(week) for week in range(weeks)]
    return [trailing_mean(0) * (factor + fmean(factors)) / 2 for factor in factors]


def _build_origin_features(
    origins: Sequence[int], weekly_sales: DataFrame, chain_units_map: Column, weeks: int
) -> DataFrame:
    """Compute trailing mean shares of chain-wide units, the baseline and the targets per article and forecast origin."""
    row_count, article_count = weekly_sales.agg(
        F.count("*"), F.approx_count_distinct("article_id")
    ).first()
    # Repartition by article before the explode, so each task only holds the origins of its own articles.
    sales_by_origin = (
        weekly_sales.repartition(
            estimate_num_partitions(
                weekly_sales.sparkSession, row_count + article_count * len(origins)
            ),
            "article_id",
        )
        .withColumn(
            "share", F.try_divide("units", F.try_element_at(chain_units_map, "week"))
        )
        .withColumn("origin", F.explode(F.lit(list(origins))))
        .withColumn("age", F.expr("origin - week"))
    )
    # For new articles, average only over the weeks since the first sale.
    mean_share_exprs = [
        f"try_divide(sum(IF(age BETWEEN 1 AND {lookback}, share, 0)), least(max(age), {lookback})) AS share_{lookback}"
        for lookback in LOOKBACK_WEEKS
    ]
    return (
        sales_by_origin.groupBy("article_id", "origin")
        .agg(
            *map(F.expr, mean_share_exprs),
            F.expr(
                f"sum(IF(age BETWEEN 1 AND {BASELINE_WEEKS}, units, 0)) / {BASELINE_WEEKS} AS baseline_units"
            ),
            F.expr(
                f"sum(IF(-age BETWEEN 0 AND {weeks - 1}, share, 0)) / {weeks} AS next_share"
            ),
            F.array(
                *[
                    F.expr(f"sum(IF(-age = {weeks_ahead}, units, 0))")
                    for weeks_ahead in range(weeks)
                ]
            ).alias("next_units"),
            F.expr("max(age) > 0 AS was_sold"),
        )
        .where("was_sold")
    )


def _predict_share(train_df: DataFrame) -> Column:
    """Predict an article's share of chain-wide units, falling back to its recent share if no model can be fitted."""
    # Normalise by long-run share to put all articles on one scale. Variance grows with that share, as with count data.
    long_run_col = f"share_{max(LOOKBACK_WEEKS)}"
    features = {
        f"last_{lookback}_weeks": f"try_divide(share_{lookback}, {long_run_col})"
        for lookback in LOOKBACK_WEEKS
    }
    share_ratio = fit_linear_no_intercept(
        train_df.where(f"{long_run_col} > 0"),
        features,
        f"next_share / {long_run_col}",
        weight=long_run_col,
    )
    return (
        F.col(f"share_{BASELINE_WEEKS}")
        if share_ratio is None
        else share_ratio * F.col(long_run_col)
    )


def _estimate_median_units(train_df: DataFrame) -> Column:
    """Return `mean_units` minus the offset that minimises historical mean absolute error, floored at 0."""
    candidates = [f"greatest(mean_units - {offset}D, 0)" for offset in MEDIAN_OFFSETS]
    # Round so that floating-point summation order cannot break ties.
    mae_exprs = [
        f"coalesce(round(avg(abs({candidate} - actual_units)), 6), 0)"
        for candidate in candidates
    ]
    mae_values = list(train_df.selectExpr(*mae_exprs).first())
    return F.expr(candidates[mae_values.index(min(mae_values))])


def _compute_error_metrics(forecast: DataFrame) -> Metrics:
    mae_exprs = [
        f"avg(abs({name}_units - actual_units)) AS {name}_mean_error"
        for name in ("forecast", "baseline")
    ]
    return forecast.selectExpr(*mae_exprs).first().asDict()
