"""Tune each article-store pair's minimum and maximum stock levels by backtesting against its sales history.

The simulated min/max policy orders up to the maximum whenever the inventory position (stock plus open orders)
falls below the minimum. Each pair is one row holding its daily demand, bounded by the number of days, and rows are
partitioned by pair. Each task runs a vectorized simulation of all candidate levels for a batch of pairs.

Sales per pair are sparse, so picking a candidate on that pair's cost alone tends to overfit. Each candidate is
therefore also scored by its mean cost across pairs with a similar sales frequency.
"""

from collections.abc import Iterator
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import InvalidOptionError
from tillhouse.functions.measures import days_between, safe_divide
from tillhouse.model import (
    START_DATE,
    END_DATE,
    ARTICLE_STORE_KEYS,
    PROVIDERS,
    SALES,
    SNAPSHOTS,
)
from tillhouse.operators.frames import fill_nulls_with_zero
from tillhouse.operators.rules import is_out_of_range
from tillhouse.plans.stock.timeline import get_latest_snapshots, get_supply_terms
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.folders import materialize

# Candidate minimums, in standard deviations above the mean lead-time demand.
SAFETY_FACTORS = (0.0, 1.0, 1.5, 2.0, 2.5, 3.0, 4.0, 5.5)
# Candidate maximums, in economic order quantities (EOQ) above the minimum.
LOT_FACTORS = (0.7, 1.0, 1.4)
NUM_CANDIDATES = len(SAFETY_FACTORS) * len(LOT_FACTORS)
# Exponential decay time constant: a day's weight in the search falls by a factor of e over this many days.
DECAY_DAYS = 365
# Small enough for a batch's arrays to fit in the CPU cache.
PAIRS_PER_BATCH = 400


class Costs(NamedTuple):
    """Inventory cost parameters, as multiples of the article's unit price."""

    lost_unit: float
    unit_day_held: float
    order: float


def tune_stock_levels(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = START_DATE,
    end: date = END_DATE,
    holdout_days: int = 120,
    lost_sale_cost: float = 0.3,
    yearly_holding_cost: float = 0.25,
    order_cost: float = 0.1,
) -> DataFrame:
    """Find the lowest-cost stock levels for each pair with a snapshot, and evaluate them on a holdout period.

    Costs are multiples of the article's unit price: per unit of lost demand, per unit held for a year, and per
    order. Cost, fill rate and mean stock are reported over the last `holdout_days` for both the tuned and the
    current levels. Metrics for the current levels are null if the pair has no valid levels.
    """
    search_days = (end - start).days + 1 - holdout_days
    if min(search_days, holdout_days) <= 0:
        raise InvalidOptionError("The holdout must leave days on both sides.")
    if yearly_holding_cost <= 0:
        raise InvalidOptionError(
            "If stock costs nothing to hold, no level is high enough."
        )
    costs = Costs(lost_sale_cost, yearly_holding_cost / 365, order_cost)

    pairs = _with_candidate_levels(
        _build_demand_history(Dataset(spark, data_dir), start, end, search_days), costs
    )
    repartitioned = pairs.repartition(
        get_shuffle_partitions(spark), *ARTICLE_STORE_KEYS
    )
    backtests = _with_best_candidate(
        materialize(
            _backtest_candidates(repartitioned, search_days, holdout_days, costs)
        )
    )

    def get_holdout_metrics(prefix: str, candidate_index: Column) -> list[Column]:
        return [
            F.get("holdout_cost", candidate_index).alias(f"{prefix}_cost"),
            (
                1 - safe_divide(F.get("holdout_lost", candidate_index), "holdout_units")
            ).alias(f"{prefix}_fill_rate"),
            (F.get("holdout_held", candidate_index) / holdout_days).alias(
                f"{prefix}_mean_stock"
            ),
        ]

    return backtests.select(
        *ARTICLE_STORE_KEYS,
        "lead_days",
        "holdout_units",
        F.col("min_level").alias("current_min"),
        F.col("max_level").alias("current_max"),
        F.get("minimums", "best").alias("tuned_min"),
        F.get("maximums", "best").alias("tuned_max"),
        *get_holdout_metrics("current", F.when(F.col("has_levels"), NUM_CANDIDATES)),
        *get_holdout_metrics("tuned", F.col("best")),
    )


def _build_demand_history(
    dataset: Dataset, start: date, end: date, search_days: int
) -> DataFrame:
    """Return the levels, lead time, `demand` by day index and weighted demand moments of each pair with a snapshot.

    Sales with an out-of-range quantity are excluded. A missing or out-of-range lead time defaults to the
    maximum allowed.
    """
    in_search_period = F.col("day") < search_days
    units = F.col("units")
    weight = F.when(
        in_search_period,
        F.exp((F.col("day") - search_days) / DECAY_DAYS)
        / _compute_decay_weights(search_days).sum(),
    )
    demand = (
        dataset.merged_between(SALES, start, end)
        .where(~is_out_of_range(SALES, "quantity"))
        .groupBy(*ARTICLE_STORE_KEYS, days_between(start, "sold_on").alias("day"))
        .agg(F.sum("quantity").alias("units"))
        .groupBy(*ARTICLE_STORE_KEYS)
        .agg(
            F.collect_list(F.struct("day", "units")).alias("demand"),
            F.count_if(in_search_period).alias("selling_days"),
            F.sum(weight * units).alias("mean"),
            F.sum(weight * units * units).alias("mean_square"),
            F.sum(F.when(~in_search_period, units)).alias("holdout_units"),
        )
    )
    lead_times = (
        get_supply_terms(dataset)
        .where(~is_out_of_range(PROVIDERS, "lead_days"))
        .select("article_id", "lead_days")
    )
    pairs = (
        get_latest_snapshots(dataset.raw(SNAPSHOTS), end, "min_level", "max_level")
        .select(*ARTICLE_STORE_KEYS, "min_level", "max_level")
        .join(demand, list(ARTICLE_STORE_KEYS), "left")
        .join(lead_times, "article_id", "left")
        .fillna({"lead_days": PROVIDERS.ranges["lead_days"][1]})
    )
    return fill_nulls_with_zero(
        pairs, "selling_days", "mean", "mean_square", "holdout_units"
    )


def _with_candidate_levels(pairs: DataFrame, costs: Costs) -> DataFrame:
    """Add `minimums` and `maximums` arrays holding the candidate levels, followed by the current levels."""
    stddev_expr = "sqrt(greatest(mean_square - mean * mean, 0) * (lead_days + 1))"
    eoq_expr = f"sqrt(2 * mean * {costs.order / costs.unit_day_held}D)"
    min_exprs = []
    max_exprs = []
    for safety_factor in SAFETY_FACTORS:
        for lot_factor in LOT_FACTORS:
            min_exprs.append(
                f"greatest(ceil(mean * (lead_days + 1) + {safety_factor}D * deviation), 1)"
            )
            max_exprs.append(f"{min_exprs[-1]} + ceil({lot_factor}D * lot)")
    has_levels = "coalesce(min_level BETWEEN 0 AND max_level, false)"
    pair_stats = pairs.selectExpr(
        "*",
        f"{stddev_expr} AS deviation",
        f"{eoq_expr} AS lot",
        f"{has_levels} AS has_levels",
    )
    return pair_stats.selectExpr(
        "* EXCEPT (mean, mean_square, deviation, lot)",
        f"array({', '.join(min_exprs)}, IF(has_levels, min_level, 0)) AS minimums",
        f"array({', '.join(max_exprs)}, IF(has_levels, max_level, 0)) AS maximums",
    )


def _backtest_candidates(
    pairs: DataFrame, search_days: int, holdout_days: int, costs: Costs
) -> DataFrame:
    """Simulate each pair's candidate and current levels, replacing `demand` with arrays of the resulting metrics.

    `search_cost` is normalized by the pair's mean across candidates, so pairs of different volumes are comparable.
    """
    metric_names = ("search_cost", "holdout_cost", "holdout_lost", "holdout_held")
    # Capture only plain values in the closures, so executors don't need this package installed.
    weights = _compute_decay_weights(search_days)
    lost_sale_cost, holding_cost, order_cost = costs

    def simulate_policy(
        demand: np.ndarray,
        lead_days: np.ndarray,
        min_levels: np.ndarray,
        max_levels: np.ndarray,
    ) -> np.ndarray:
        """Return totals indexed by (metric, pair, candidate). `demand` is indexed by (day, pair)."""
        on_hand = max_levels.copy()
        inventory_position = max_levels.copy()
        pair_indices = np.arange(len(min_levels))
        arrivals = np.zeros((lead_days.max() + 1, *min_levels.shape), np.int64)
        search_cost, holdout_cost, lost_units, unit_days_held = totals = np.zeros(
            (len(metric_names), *min_levels.shape)
        )
        for day, daily_demand in enumerate(demand[:, :, np.newaxis]):
            on_hand += arrivals[day % len(arrivals)]
            units_sold = np.minimum(on_hand, daily_demand)
            on_hand -= units_sold
            inventory_position -= units_sold
            needs_reorder = inventory_position < min_levels
            order_quantity = (max_levels - inventory_position) * needs_reorder
            inventory_position += order_quantity
            arrivals[(day + lead_days) % len(arrivals), pair_indices] = order_quantity
            cost = (
                lost_sale_cost * (daily_demand - units_sold)
                + holding_cost * on_hand
                + order_cost * needs_reorder
            )
            if day < search_days:
                search_cost += weights[day] * cost
            else:
                holdout_cost += cost
                lost_units += daily_demand - units_sold
                unit_days_held += on_hand
        search_cost /= search_cost[:, :NUM_CANDIDATES].mean(axis=1, keepdims=True)
        return totals

    def simulate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            input_batch.slice(offset, PAIRS_PER_BATCH)
            for input_batch in batches
            for offset in range(0, len(input_batch), PAIRS_PER_BATCH)
        )
        for batch in slices:
            daily_sales = batch["demand"].flatten()
            demand = np.zeros((search_days + holdout_days, len(batch)), np.int64)
            pair_indices = np.arange(len(batch)).repeat(
                batch["demand"].value_lengths().fill_null(0)
            )
            demand[daily_sales.field("day"), pair_indices] = daily_sales.field("units")
            min_levels, max_levels = (
                batch[name].flatten().to_numpy().reshape(len(batch), -1)
                for name in ("minimums", "maximums")
            )
            output_batch = batch.drop_columns("demand")
            for name, values in zip(
                metric_names,
                simulate_policy(
                    demand, batch["lead_days"].to_numpy(), min_levels, max_levels
                ),
            ):
                output_batch = output_batch.append_column(name, pa.array(list(values)))
            yield output_batch

    schema = ", ".join(
        [
            pairs.drop("demand").schema.toDDL(),
            *(f"{name} array<double>" for name in metric_names),
        ]
    )
    return pairs.mapInArrow(simulate_batches, schema)


def _with_best_candidate(backtests: DataFrame) -> DataFrame:
    """Add `best`, the index of the candidate minimizing the pair's cost plus its sales-frequency bucket's mean cost.

    The current levels also count as a candidate if the pair has them.
    """
    bucketed = backtests.withColumn("pace", F.floor(F.log2(F.col("selling_days") + 1)))
    cost_exprs = [
        *(f"search_cost[{i}]" for i in range(NUM_CANDIDATES)),
        f"IF(has_levels, search_cost[{NUM_CANDIDATES}], NULL)",
    ]
    # Round so that floating-point summation order doesn't break ties.
    mean_costs_sql = ", ".join(
        f"round(avg({cost_expr}), 9)" for cost_expr in cost_exprs
    )
    # Small enough to broadcast: one row per log2 bucket of selling days, about a dozen in total.
    bucket_costs = F.broadcast(
        bucketed.groupBy("pace").agg(F.expr(f"array({mean_costs_sql}) AS class_cost"))
    )
    combined_cost_expr = f"zip_with(array({', '.join(cost_exprs)}), class_cost, (own, similar) -> own + similar)"
    scored = bucketed.join(bucket_costs, "pace").withColumn(
        "together", F.expr(combined_cost_expr)
    )
    return scored.withColumn(
        "best", F.expr("int(array_position(together, array_min(together))) - 1")
    )


def _compute_decay_weights(search_days: int) -> np.ndarray:
    return np.exp(np.arange(-search_days, 0) / DECAY_DAYS)
