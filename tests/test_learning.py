"""Tests for the ML jobs: holdout accuracy, absence of data leakage and robustness to edge-case input."""

import itertools
import math
import random
from datetime import date, timedelta
from functools import cache

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import (
    append_table_file,
    assert_same_rows,
    collect_by_key,
    run_reference_query,
    get_dataset_path,
    write_dataset,
)
from tillhouse.jobs import JOBS
from tillhouse.learning.demand import forecast_chain, forecast_origins
from tillhouse.learning.evaluation import risk_quality
from tillhouse.learning.models import fit_logistic
from tillhouse.learning.stockouts import build_daily_stock_features
from tillhouse.model import TABLES
from tillhouse.plans.stock.tuning import tune_stock_levels
from tillhouse.session import run_concurrently, create_report_df
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.lake import Lake

# Maps each job to its prediction column and a reference SQL query for the remaining columns.
REFERENCE_QUERIES = {
    "member_clusters": (
        "cluster_id",
        """SELECT member_id, ln(1 + (DATE '2024-12-31' - max(sold_on))), ln(1 + count(*)),
            ln(1 + greatest(sum(amount)::DOUBLE, 0))
        FROM sales SEMI JOIN members USING (member_id) WHERE year(sold_on) IN (2023, 2024) GROUP BY 1""",
    ),
    "member_churn_risk": (
        "risk",
        """SELECT member_id, DATE '2024-09-30' - max(sold_on) FILTER (sold_on < '2024-10-01'),
            max(sold_on) < '2024-10-01'
        FROM sales SEMI JOIN members USING (member_id) WHERE year(sold_on) IN (2023, 2024)
        GROUP BY 1 HAVING min(sold_on) < '2024-10-01'""",
    ),
    "demand_forecast": (
        "forecast_units",
        """SELECT article_id, week::DATE, sum(if(sold_on - week::DATE BETWEEN 0 AND 6, quantity, 0)),
            sum(if(sold_on BETWEEN '2024-10-07' AND '2024-12-01', quantity, 0)) / 8
        FROM sales, range(DATE '2024-12-02', DATE '2024-12-30', INTERVAL 7 DAY) weeks (week)
        WHERE quantity BETWEEN 1 AND 99 AND sold_on >= '2023-01-02' GROUP BY 1, 2 HAVING min(sold_on) < '2024-12-02'""",
    ),
    "stockout_risk": (
        "risk",
        """SELECT seen.snapshot_id, seen.article_id, seen.store_id, bool_or(later.is_out)
        FROM stock seen LEFT JOIN stock later ON later.article_id = seen.article_id AND later.store_id = seen.store_id
            AND later.snapshot_on - seen.snapshot_on BETWEEN 1 AND 14
        WHERE NOT seen.is_out AND seen.snapshot_on BETWEEN '2024-10-01' AND '2024-12-17' GROUP BY ALL""",
    ),
    "return_risk": (
        "risk",
        """SELECT sale_id, EXISTS (FROM sale_returns WHERE sale_returns.sale_id = sales.sale_id)
        FROM sales WHERE sold_on BETWEEN '2024-07-01' AND '2024-09-30'""",
    ),
}
PURCHASES_SQL = """
    SELECT DISTINCT member_id, article_id, sold_on < '2024-10-01'
    FROM sales SEMI JOIN members USING (member_id) SEMI JOIN articles USING (article_id)
    WHERE year(sold_on) IN (2023, 2024)
"""


@pytest.fixture(scope="module")
def real_dir():
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="module")
def learned(spark):
    """Return a memoized function that runs a job on a dataset."""
    return cache(lambda job, data_dir: JOBS[job](spark, data_dir))


@pytest.fixture(params=["real_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def auc(scores, labels) -> float:
    ranks = pd.Series(list(scores)).rank().to_numpy()
    labels = np.array(labels, bool)
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def get_purchases_by_member(data_dir: str, is_training: bool) -> dict[int, set[int]]:
    rows = sorted(
        row
        for row in run_reference_query(PURCHASES_SQL, data_dir)
        if row[2] == is_training
    )
    return {
        member: {row[1] for row in group}
        for member, group in itertools.groupby(rows, lambda row: row[0])
    }


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_rows_match_reference_and_predictions_are_in_range(learned, job, data_dir):
    result = learned(job, data_dir)
    prediction_col, query = REFERENCE_QUERIES[job]
    assert_same_rows(
        result.drop(prediction_col).collect(), run_reference_query(query, data_dir)
    )
    upper_bound = {"risk": 1, "cluster_id": 4}.get(prediction_col, 1e12)
    assert all(0 <= row[prediction_col] <= upper_bound for row in result.collect())


@pytest.mark.parametrize(
    ("job", "last_days", "columns"),
    [
        ("member_churn_risk", {"sold_on": "2024-09-30"}, ["member_id", "risk"]),
        (
            "demand_forecast",
            {"sold_on": "2024-12-01"},
            ["article_id", "week_start", "forecast_units"],
        ),
        (
            "return_risk",
            {"sold_on": "2024-07-31", "returned_on": "2024-06-30"},
            ["sale_id", "risk"],
        ),
        (
            "stockout_risk",
            {"sold_on": "2024-10-07", "snapshot_on": "2024-10-07"},
            ["snapshot_id", "risk"],
        ),
        (
            "article_recommendations",
            {"sold_on": "2024-09-30"},
            ["member_id", "offer_rank", "article_id"],
        ),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    learned, real_dir, tmp_path, job, last_days, columns
):
    for table in TABLES:
        rows = pq.read_table(f"{real_dir}/{table.name}.parquet")
        if table.date_column in last_days:
            rows = rows.filter(
                pc.field(table.date_column)
                <= date.fromisoformat(last_days[table.date_column])
            )
        append_table_file(tmp_path, table, rows)
    full, truncated = (
        {
            row[:-1]: row[-1]
            for row in learned(job, input_dir).select(*columns).collect()
        }
        for input_dir in (real_dir, str(tmp_path))
    )
    assert truncated and truncated == pytest.approx(
        {key: full[key] for key in truncated}, rel=1e-9
    )


def test_jobs_run_on_a_single_sale(spark, tmp_path):
    sales = [{"member_id": 1, "sold_on": "2024-09-30"}]
    snapshots = [{"snapshot_on": "2024-10-01"}]
    data_dir = write_dataset(
        tmp_path,
        members=[{}],
        articles=[{}],
        sale_transactions=sales,
        stock_snapshots=snapshots,
    )
    assert run_concurrently(
        spark, lambda job: len(JOBS[job](spark, data_dir).collect()), REFERENCE_QUERIES
    ) == [1, 1, 4, 1, 1]


def test_clusters_have_lower_inertia_than_rfm_quintiles(learned, real_dir):
    members = learned("member_clusters", real_dir).toPandas()
    features = members[["log_recency", "log_frequency", "log_monetary"]]
    features = (features - features.mean()) / features.std(ddof=0)
    quintiles = pd.qcut((features @ [-1, 1, 1]).rank(method="first"), 5, labels=False)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(members.cluster_id).mean().to_numpy()
    nearest_centroid = (
        ((features.to_numpy()[:, np.newaxis] - centroids) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert len(centroids) == 5
    assert (nearest_centroid == members.cluster_id).mean() >= 0.95
    assert compute_inertia(members.cluster_id) < compute_inertia(quintiles)


def test_churn_risk_beats_recency_baseline_and_records_auc(spark, real_dir, lake_dir):
    scored = JOBS["member_churn_risk"](spark, real_dir, lake_dir=lake_dir).toPandas()
    assert auc(scored.risk, scored.churned) > auc(scored.recency_days, scored.churned)
    assert scored.risk.mean() == pytest.approx(scored.churned.mean(), abs=0.05)
    metrics = collect_by_key(
        Lake(spark, lake_dir).table("audit", "model_quality").read(), "figure", "value"
    )
    assert metrics["auc"] == pytest.approx(auc(scored.risk, scored.churned), abs=0.001)


def test_stockout_risk_beats_low_stock_baseline(learned, real_dir):
    scored = learned("stockout_risk", real_dir).dropna().toPandas()
    baseline = scored.snapshot_id.map(
        dict(run_reference_query("SELECT snapshot_id, -available FROM stock", real_dir))
    )
    assert auc(scored.risk, scored.went_out) > auc(baseline, scored.went_out) + 0.02
    assert scored.risk.mean() == pytest.approx(scored.went_out.mean(), abs=0.05)


def test_return_risk_beats_category_return_rate_baseline(learned, real_dir):
    query = """
        SELECT sale_id, avg(if(sold_on < '2024-07-01', (returned.sale_id IS NOT NULL)::INT, NULL))
            OVER (PARTITION BY category_l1)
        FROM sales LEFT JOIN merged_articles USING (article_id)
        LEFT JOIN (SELECT DISTINCT sale_id FROM sale_returns WHERE returned_on < '2024-07-01') returned USING (sale_id)
    """
    scored = learned("return_risk", real_dir).toPandas()
    baseline = scored.sale_id.map(dict(run_reference_query(query, real_dir)))
    assert auc(scored.risk, scored.was_returned) > auc(baseline, scored.was_returned)
    assert scored.risk.mean() == pytest.approx(scored.was_returned.mean(), rel=0.25)


def test_forecast_error_is_at_most_ten_percent_above_trailing_mean_baseline(
    learned, real_dir
):
    forecast = learned("demand_forecast", real_dir).toPandas()
    errors = (
        forecast[["forecast_units", "baseline_units"]]
        .sub(forecast.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units <= 1.1 * errors.baseline_units


def test_chain_forecast_applies_smoothed_prior_year_seasonality():
    units = (
        dict.fromkeys(range(-60, -30), 100)
        | dict.fromkeys(range(-30, 0), 200)
        | {-52: 150, -51: 950}
    )
    assert forecast_chain(units, 3) == [
        200 * (factor + 4) / 2 for factor in (1.5, 9.5, 1)
    ]
    assert forecast_chain({}, 1) == [0]


def test_forecast_origins_cover_full_history():
    assert list(forecast_origins(date(2023, 1, 2), date(2024, 12, 2), 4)) == list(
        range(0, -100, -4)
    )
    assert list(forecast_origins(date(2024, 12, 2), date(2024, 12, 2), 4)) == [0]


def test_stock_features_use_full_article_store_history(spark, tmp_path):
    snapshots = [
        {"snapshot_on": day, "on_hand": 0}
        for day in ("1600-01-01", "2023-01-05", "2024-10-01")
    ]
    sales = [{"sold_on": day, "quantity": 45} for day in ("1600-01-01", "2024-10-01")]
    dataset = Dataset(
        spark,
        write_dataset(tmp_path, stock_snapshots=snapshots, sale_transactions=sales),
    )
    features = collect_by_key(
        build_daily_stock_features(dataset, date(2024, 12, 31), 14),
        "snapshot_on",
        "days_counted",
        "days_out",
        "pace",
    )
    assert features[date(2024, 10, 1)] == pytest.approx((3, 3, 1))


def test_recommendations_exclude_past_purchases_and_fill_top_ten_when_possible(
    learned, data_dir
):
    train = get_purchases_by_member(data_dir, True)
    holdout = get_purchases_by_member(data_dir, False)
    catalogue = set().union(*train.values())
    recommendations = {member: [] for member in train}
    for row in sorted(learned("article_recommendations", data_dir).collect()):
        recommendations[row.member_id].append(row.article_id)
        assert row.offer_rank == len(recommendations[row.member_id])
        assert row.bought_later == (row.article_id in holdout.get(row.member_id, ()))
    for member, recommended in recommendations.items():
        candidates = catalogue - train[member]
        assert (
            len(recommended)
            == len(candidates.intersection(recommended))
            == min(10, len(candidates))
        )


def test_recommendations_have_lower_miss_rate_than_popularity_baseline(
    learned, real_dir
):
    train = get_purchases_by_member(real_dir, True)
    holdout = get_purchases_by_member(real_dir, False)
    popular = (
        pd.Series([item for items in train.values() for item in items])
        .value_counts()
        .index
    )
    relevant = {
        member: holdout[member] - items
        for member, items in train.items()
        if holdout.get(member, items) - items
    }
    baseline = {
        member: [item for item in popular if item not in train[member]][:10]
        for member in relevant
    }
    hits = (
        learned("article_recommendations", real_dir)
        .where("bought_later")
        .select("member_id")
        .distinct()
        .count()
    )
    assert len(relevant) - hits < 0.6 * sum(
        relevant[member].isdisjoint(baseline[member]) for member in relevant
    )


def test_logistic_regression_recovers_weighted_positive_rates(spark):
    examples = [(0, True, 100), (0, False, 900), (1, True, 700), (1, False, 300)]
    df = create_report_df(spark, examples, "x int, outcome boolean, weight int")
    risk = fit_logistic(
        df, {"x": "x", "constant": "1", "missing": "NULL"}, "outcome", "weight"
    )
    scored_df = df.withColumn("risk", risk)
    assert collect_by_key(scored_df.where("outcome"), "x", "risk") == pytest.approx(
        {0: 0.1, 1: 0.7}, abs=0.001
    )
    assert risk_quality(scored_df, "outcome")["auc"] == 0.5


def test_tuned_stock_levels_reduce_holdout_cost(spark, real_dir):
    levels = tune_stock_levels(spark, real_dir).toPandas()
    assert len(levels) == len(run_reference_query("FROM current_stock", real_dir))
    assert ((0 < levels.tuned_min) & (levels.tuned_min <= levels.tuned_max)).all()
    comparable = levels.dropna(subset="current_cost")
    assert comparable.tuned_cost.sum() < comparable.current_cost.sum()


def test_holdout_metrics_match_reference_simulation(spark, tmp_path):
    rng = random.Random(5)
    start = date(2024, 1, 1)
    lead_days = 4
    demand = [rng.choice([0, 0, 1, 7]) for _ in range(100)]

    def simulate_policy(min_level, max_level):
        stock = max_level
        open_orders = {}
        lost_units = 0
        unit_days = 0
        order_count = 0
        for day, daily_demand in enumerate(demand):
            stock += open_orders.pop(day, 0)
            unmet = max(daily_demand - stock, 0)
            stock = max(stock - daily_demand, 0)
            if should_reorder := stock + sum(open_orders.values()) < min_level:
                open_orders[day + lead_days] = (
                    max_level - stock - sum(open_orders.values())
                )
            if day >= 60:
                lost_units = lost_units + unmet
                unit_days = unit_days + stock
                order_count = order_count + should_reorder
        return (
            0.3 * lost_units + 0.25 / 365 * unit_days + 0.1 * order_count,
            1 - lost_units / sum(demand[60:]),
            unit_days / 40,
        )

    data_dir = write_dataset(
        tmp_path,
        providers=[{"lead_days": lead_days}],
        articles=[{}],
        stock_snapshots=[{"min_level": 5, "max_level": 12}],
        sale_transactions=[
            {"sold_on": start + timedelta(day), "quantity": units}
            for day, units in enumerate(demand)
        ],
    )
    row = tune_stock_levels(
        spark, data_dir, start=start, end=start + timedelta(99), holdout_days=40
    ).first()
    assert row[-6:] == pytest.approx(
        (*simulate_policy(5, 12), *simulate_policy(row.tuned_min, row.tuned_max))
    )


@pytest.mark.parametrize("data_dir", ["awkward_dir", "empty_dir"], indirect=True)
def test_tuning_covers_every_article_store_pair_with_a_snapshot(strained, data_dir):
    tuned = tune_stock_levels(strained, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in tuned],
        run_reference_query("SELECT article_id, store_id FROM current_stock", data_dir),
    )
    assert all(
        0 < row.tuned_min <= row.tuned_max and math.isfinite(row.tuned_cost)
        for row in tuned
    )
