"""Test that the ML jobs recover known patterns from small synthetic datasets that include anomalous rows."""

import random
from datetime import date, timedelta

import pytest

from tests.support import write_dataset
from tillhouse.learning.demand import demand_forecast
from tillhouse.learning.members import member_churn_risk, member_clusters
from tillhouse.learning.recommendations import article_recommendations
from tillhouse.learning.returns import return_risk
from tillhouse.learning.stockouts import stockout_risk

MONDAYS = [date(2023, 1, 2) + timedelta(weeks=week) for week in range(104)]
ANOMALOUS_SALES = [
    {"sale_id": -1, "article_id": 999, "quantity": 99_000, "channel": ""},
    {"sale_id": -1, "article_id": 999, "quantity": -5, "member_id": 999},
    {"sale_id": -2, "member_id": 1, "sold_on": "1970-01-01"},
    {"sale_id": -3, "member_id": 1, "sold_on": "2124-01-01"},
]


def test_clustering_recovers_five_buyer_segments(spark, tmp_path):
    segments = [
        (MONDAYS[-1:], 1),
        (MONDAYS[:1], 1),
        (MONDAYS[-40:], 1),
        (MONDAYS[:40], 1),
        (MONDAYS[-10:-4], 99),
    ]
    sales = [
        {
            "member_id": member,
            "sold_on": day,
            "quantity": segments[member % 5][1],
            "unit_price": 100 + member,
        }
        for member in range(1, 51)
        for day in segments[member % 5][0]
    ]
    clusters_df = member_clusters(
        spark,
        write_dataset(
            tmp_path, members=[{}] * 55, sale_transactions=sales + ANOMALOUS_SALES
        ),
    )
    segment_cluster_pairs = {
        (row.member_id % 5, row.cluster_id) for row in clusters_df.collect()
    }
    assert sorted(cluster for _, cluster in segment_cluster_pairs) == [0, 1, 2, 3, 4]


def test_lapsed_members_have_high_churn_risk(spark, tmp_path):
    last_weeks = {member: 104 if member % 2 else 20 + member for member in range(1, 61)}
    sales = [
        {"member_id": member, "sold_on": day}
        for member, last in last_weeks.items()
        for day in MONDAYS[:last:2]
    ]
    scored_df = member_churn_risk(
        spark,
        write_dataset(
            tmp_path, members=[{}] * 60, sale_transactions=sales + ANOMALOUS_SALES
        ),
    )
    assert {(row.churned, row.risk > 0.5) for row in scored_df.collect()} == {
        (True, True),
        (False, False),
    }


def test_forecast_captures_december_seasonality(spark, tmp_path):
    sales = [
        {
            "article_id": article,
            "sold_on": day,
            "quantity": article * (3 if day.month == 12 else 2),
        }
        for article in range(1, 11)
        for day in MONDAYS
    ]
    forecast = demand_forecast(
        spark, write_dataset(tmp_path, sale_transactions=sales + ANOMALOUS_SALES)
    ).collect()
    assert len(forecast) == 40
    assert all(
        row.forecast_units == pytest.approx(row.actual_units, rel=0.01)
        for row in forecast
    )


def test_return_risk_recovers_rates_by_category_and_channel(spark, tmp_path):
    rng = random.Random(1)
    return_rates = {
        (1, "store"): 0.02,
        (1, "online"): 0.1,
        (2, "store"): 0.15,
        (2, "online"): 0.5,
    }
    segment_by_sale = dict(enumerate(list(return_rates) * 1_500, 1))
    sales = [
        {"article_id": article, "channel": channel, "sold_on": rng.choice(MONDAYS)}
        for article, channel in segment_by_sale.values()
    ]
    returns = [
        {"sale_id": sale_id, "returned_on": sale["sold_on"] + timedelta(5)}
        for sale_id, sale in enumerate(sales, 1)
        if rng.random() < return_rates[segment_by_sale[sale_id]]
    ]
    articles = [{"category_l1": 1}, {"category_l1": 2}]
    data_dir = write_dataset(
        tmp_path,
        articles=articles,
        sale_transactions=sales + ANOMALOUS_SALES,
        sale_returns=returns,
    )
    risks = {
        segment_by_sale[row.sale_id]: row.risk
        for row in return_risk(spark, data_dir).collect()
    }
    assert risks == pytest.approx(return_rates, abs=0.04)


def test_stockout_risk_increases_with_sales_velocity(spark, tmp_path):
    snapshots = [{"store_id": 99, "on_hand": -(2**31), "snapshot_on": "2024-06-03"}]
    sales = list(ANOMALOUS_SALES)
    for store in range(1, 13):
        weekly_units = 10 if store % 2 else 1
        for week, day in enumerate(MONDAYS):
            snapshots.append(
                {
                    "store_id": store,
                    "snapshot_on": day,
                    "on_hand": 40 - weekly_units * (week % 5),
                }
            )
            sales.append({"store_id": store, "sold_on": day, "quantity": weekly_units})
    for snapshot in snapshots:
        snapshot["reserved"] = 0 if snapshot["store_id"] % 2 else 25
    scored_df = stockout_risk(
        spark,
        write_dataset(tmp_path, stock_snapshots=snapshots, sale_transactions=sales),
    )
    assert {
        (row.went_out, row.risk > 0.5)
        for row in scored_df.where("store_id % 2 = 0").collect()
    } == {(False, False)}
    assert all(row.risk > 0.5 for row in scored_df.where("went_out").collect())


def test_recommendations_rank_co_purchased_article_above_best_seller(
    strained, tmp_path
):
    rng = random.Random(1)
    article_groups = [range(1, 5), range(5, 9), range(9, 13)]
    sales = [{"member_id": member, "article_id": 13} for member in range(61, 101)]
    held_out = {}
    for member in range(1, 61):
        held_out[member], *purchased = rng.sample(article_groups[member % 3], 4)
        sales += [{"member_id": member, "article_id": article} for article in purchased]
    data_dir = write_dataset(
        tmp_path,
        members=[{}] * 100,
        articles=[{}] * 13,
        sale_transactions=sales + ANOMALOUS_SALES,
    )
    recommendations_df = article_recommendations(strained, data_dir, offers=2).where(
        "member_id <= 60"
    )
    expected = [
        row
        for member, article in held_out.items()
        for row in ((member, 1, article), (member, 2, 13))
    ]
    assert sorted(row[:3] for row in recommendations_df.collect()) == expected
