"""Demand level and variability per article-store pair. Days and weeks without sales count as implicit zeros."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import InvalidOptionError
from tillhouse.functions.measures import days_between, safe_divide
from tillhouse.model import END_DATE, ARTICLE_STORE_KEYS, SALES
from tillhouse.plans.stock.timeline import get_supply_terms
from tillhouse.sources.dataset import Dataset

# Z-score for a 95% service level.
SERVICE_FACTOR = 1.65


def safety_stock_levels(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = END_DATE.year,
    service_factor: float = SERVICE_FACTOR,
) -> DataFrame:
    """Compute each pair's safety stock and reorder point from a year of daily demand and the provider's lead time.

    Safety stock is `service_factor` standard deviations of lead-time demand. The reorder point is the safety
    stock plus the mean lead-time demand.
    """
    dataset = Dataset(spark, data_dir)
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    num_days = (year_end - year_start).days + 1
    demand_stats = (
        dataset.merged_between(SALES, year_start, year_end)
        .groupBy(*ARTICLE_STORE_KEYS, "sold_on")
        .agg(F.sum("quantity").cast("decimal(18)").alias("units"))
        .groupBy(*ARTICLE_STORE_KEYS)
        .agg(
            F.expr("int(count(*)) AS selling_days"),
            F.expr(f"double(sum(units)) / {num_days} AS mean_demand"),
            # Decimal arithmetic keeps this difference exact, so constant demand has a standard deviation of exactly 0.
            F.expr(
                f"double({num_days} * sum(units * units) - sum(units) * sum(units)) AS spread"
            ),
        )
        .withColumn("sd_demand", F.sqrt(F.col("spread") / (num_days * (num_days - 1))))
    )
    return (
        demand_stats.join(
            get_supply_terms(dataset).where("lead_days >= 0"), "article_id", "left"
        )
        .withColumn(
            "safety_stock", service_factor * F.col("sd_demand") * F.sqrt("lead_days")
        )
        .selectExpr(
            *ARTICLE_STORE_KEYS,
            "selling_days",
            "mean_demand",
            "sd_demand",
            "lead_days",
            "safety_stock",
            "mean_demand * lead_days + safety_stock AS reorder_point",
        )
    )


def smoothed_weekly_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    first_monday: date = date(2023, 1, 2),
    last_sunday: date = date(2024, 12, 29),
    smoothing: float = 0.2,
) -> DataFrame:
    """Forecast next week's units per pair with simple exponential smoothing, starting from the pair's first sale.

    Each week the level is updated by `smoothing` times the forecast error, and the final level is the forecast.
    The mean absolute error indicates its accuracy.
    """
    if not 0 < smoothing <= 1:
        raise InvalidOptionError("The smoothing factor must be above 0 and at most 1.")
    num_weeks = (last_sunday - first_monday).days // 7 + 1
    weekly_sales = (
        Dataset(spark, data_dir)
        .merged_between(SALES, first_monday, last_sunday)
        .groupBy(
            *ARTICLE_STORE_KEYS,
            F.floor(days_between(first_monday, "sold_on") / 7)
            .cast("int")
            .alias("week"),
        )
        .agg(F.sum("quantity").cast("double").alias("units"))
        .groupBy(*ARTICLE_STORE_KEYS)
        # The array is bounded: at most one element per week in the period.
        .agg(F.sort_array(F.collect_list(F.struct("week", "units"))).alias("sold"))
    )

    def make_state(week: Column, level: Column, error: Column) -> Column:
        return F.struct(week.alias("week"), level.alias("level"), error.alias("error"))

    def decay_until(state: Column, week: Column) -> tuple[Column, Column]:
        """Return the level and cumulative error after the zero-sales weeks before `week`, using a geometric series."""
        decay = F.pow(1.0 - smoothing, week - state.week - 1)
        return (
            state.level * decay,
            state.error + F.abs(state.level) * (1 - decay) / smoothing,
        )

    def update_state(state: Column, obs: Column) -> Column:
        level, error = decay_until(state, obs.week)
        return make_state(
            obs.week,
            level + smoothing * (obs.units - level),
            error + F.abs(obs.units - level),
        )

    first_obs = F.col("sold")[0]
    remaining_obs = F.slice("sold", 2, num_weeks)
    end_week = F.lit(num_weeks)
    initial_state = make_state(first_obs.week, first_obs.units, F.lit(0.0))
    final_state = F.aggregate(
        remaining_obs,
        initial_state,
        update_state,
        lambda acc: make_state(end_week, *decay_until(acc, end_week)),
    )
    return weekly_sales.withColumns(
        {"last": final_state, "week_count": num_weeks - first_obs.week}
    ).select(
        *ARTICLE_STORE_KEYS,
        F.date_add(F.lit(first_monday), first_obs.week * 7).alias("first_week"),
        "week_count",
        F.col("last.level").alias("forecast_units"),
        safe_divide("last.error", F.col("week_count") - 1).alias("mean_abs_error"),
    )
