"""Return risk prediction for sales."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import days_between, sum_columns
from tillhouse.learning.evaluation import publish_predictions, risk_quality
from tillhouse.learning.models import fit_logistic
from tillhouse.model import ARTICLES, PROVIDERS, RETURNS, SALES
from tillhouse.operators.joins import lookup
from tillhouse.operators.rules import is_out_of_range
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.folders import materialize

# Smoothing strength: at this many sales, an article's own return rate and its category's have equal weight.
PRIOR_SALES = 200
# Prior for a category with no sales history.
SALES_PER_RETURN = 20
# Number and length of the training periods. The oldest period also includes all earlier sales.
PERIODS = 3
PERIOD_DAYS = 150

FEATURES = {
    "category_record": "ln(category_rate)",
    "article_record": f"ln((earlier_returns / category_rate + {PRIOR_SALES}) / (earlier_sales + {PRIOR_SALES}))",
    "provider_quality": "quality_score - 4",
    "has_no_quality": "quality_score IS NULL",
    "price": "ln(1 + greatest(list_price, 0))",
    "quantity": "quantity_class",
    "is_discounted": "is_discounted",
    **{
        f"through_{channel}": f"channel = '{channel}'"
        for channel in SALES.labels["channel"]
    },
}


def return_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    start: date = date(2024, 7, 1),
    end: date = date(2024, 9, 30),
    settling_days: int = 30,
) -> DataFrame:
    """Predict the return probability of each sale from `start` to `end`, using features known at the time of sale.

    Trains only on events before `start`. Sales in the last `settling_days` before `start` are excluded
    because their returns may not have arrived yet.
    """
    dataset = Dataset(spark, data_dir)
    sales = _build_labelled_sales(dataset, start - timedelta(settling_days), start, end)
    # Aggregate identical examples into one weighted row, so the cost per iteration doesn't scale with sales volume.
    weighted_sales = materialize(
        sales.groupBy(*sales.drop("sale_id").columns).agg(
            F.count("*").alias("sale_count")
        )
    )
    article_history = _build_article_history(dataset, weighted_sales)
    join_keys = ["article_id", "periods_back"]

    train_df = lookup(
        weighted_sales.where("periods_back > 0"), article_history, join_keys
    )
    risk = fit_logistic(train_df, FEATURES, "was_returned", weight="sale_count")
    inference_df = lookup(
        sales.where("periods_back = 0"), article_history, join_keys, spread_by="sale_id"
    )
    predictions = inference_df.select("sale_id", "was_returned", risk.alias("risk"))
    return publish_predictions(
        predictions,
        "return_risk",
        partial(risk_quality, outcome="was_returned"),
        lake_dir,
    )


def _build_labelled_sales(
    dataset: Dataset, train_before: date, start: date, end: date
) -> DataFrame:
    """Build the features and label for each sale. `periods_back` is 0 for inference and positive for training."""
    returns = (
        dataset.raw(RETURNS)
        .groupBy("sale_id")
        .agg(F.min("returned_on").alias("returned_on"))
    )
    is_training = F.col("sold_on") < train_before
    periods_back = F.least(
        F.ceil(days_between("sold_on", train_before) / PERIOD_DAYS), F.lit(PERIODS)
    )
    return materialize(
        dataset.merged(SALES)
        .where(is_training | F.col("sold_on").between(start, end))
        .join(returns, "sale_id", "left")
        .select(
            "sale_id",
            "article_id",
            F.lower(F.trim("channel")).alias("channel"),
            F.expr("int(log2(least(greatest(quantity, 1), 64))) AS quantity_class"),
            F.expr("discount_pct > 0 AS is_discounted"),
            F.when(is_training, periods_back).otherwise(0).alias("periods_back"),
            (
                F.col("returned_on").isNotNull()
                & (~is_training | (F.col("returned_on") < start))
            ).alias("was_returned"),
        )
    )


def _build_article_history(dataset: Dataset, weighted_sales: DataFrame) -> DataFrame:
    """Return prior sale and return counts, category return rate, price and provider quality per article and period.

    The counts cover only earlier periods to avoid target leakage.
    """
    history_window = (
        Window.partitionBy("article_id").orderBy("periods_back").rowsBetween(1, PERIODS)
    )
    period_counts = (
        weighted_sales.groupBy("article_id", "periods_back")
        .agg(
            *sum_columns("sale_count"),
            F.expr("sum(IF(was_returned, sale_count, 0)) AS return_count"),
        )
        .withColumn("earlier_sales", F.sum("sale_count").over(history_window))
        .withColumn("earlier_returns", F.sum("return_count").over(history_window))
    )
    # Unknown articles have a null category. Wrapping it in a struct makes the join key null-safe.
    articles = period_counts.join(
        dataset.merged(ARTICLES), "article_id", "left"
    ).withColumn("category", F.struct("category_l1"))
    articles = materialize(
        articles.select(*period_counts.columns, "category", "provider_id", "list_price")
    )

    returns_expr, sales_expr = (
        f"sum(IF(periods_back > 0, {name}, 0))"
        for name in ("return_count", "sale_count")
    )
    category_rates = articles.groupBy("category").agg(
        F.expr(
            f"({returns_expr} + 1) / ({sales_expr} + {SALES_PER_RETURN}) category_rate"
        )
    )
    providers = dataset.merged(PROVIDERS).where(
        ~is_out_of_range(PROVIDERS, "quality_score")
    )
    quality_scores = providers.select("provider_id", "quality_score")
    articles_with_rates = lookup(
        articles.drop("sale_count", "return_count"),
        category_rates,
        "category",
        spread_by="article_id",
    )
    return materialize(
        lookup(
            articles_with_rates,
            quality_scores,
            "provider_id",
            spread_by="article_id",
            like=articles,
        )
    )
