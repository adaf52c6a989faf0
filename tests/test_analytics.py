"""Tests for member, stock, return and quality reports against small, hand-computed examples."""

import math
from datetime import date, timedelta

from tests.support import assert_same_rows, collect_by_key, values, write_dataset
from tillhouse.plans.members.rfm import rfm_scores, rfm_segments
from tillhouse.plans.quality.duplicates import duplicate_article_groups, duplicate_audit
from tillhouse.plans.quality.feeds import unusual_sales_days
from tillhouse.plans.quality.outliers import price_outliers
from tillhouse.plans.returns.analysis import over_returned_sales, return_checks
from tillhouse.plans.sales.articles import article_abc_classes, discount_elasticity
from tillhouse.plans.stock import demand, positions, stockouts, supply


def january(day):
    return date(2024, 1, day)


def counts(*days_and_units):
    return [{"snapshot_on": day, "on_hand": units} for day, units in days_and_units]


def make_sales_rows(*days_and_units):
    return [{"sold_on": day, "quantity": units} for day, units in days_and_units]


def test_rfm_quintiles_break_ties_by_member_id_with_larger_buckets_first(
    spark, tmp_path
):
    sales = [
        {"member_id": member, "sold_on": "2024-12-21"}
        for member in (*range(1, 8), 99, None)
    ]
    data_dir = write_dataset(tmp_path, members=[{}] * 8, sale_transactions=sales)
    buyers = [
        (member, 10, 1, 100.0, score, score, score)
        for member, score in enumerate((1, 1, 2, 2, 3, 4, 5), 1)
    ]
    assert sorted(rfm_scores(spark, data_dir).collect()) == [
        *buyers,
        (8, None, 0, 0.0, None, None, None),
    ]
    segments = collect_by_key(rfm_segments(spark, data_dir), "segment", "member_count")
    assert segments == {"lost": 4, "regular": 1, "champion": 2, "no_purchase": 1}


def test_stock_status_flags_at_boundary_values(spark, tmp_path):
    levels = {"min_level": 10, "max_level": 50, "reserved": 2, "in_transit": 5}
    snapshots = [{"on_hand": units, **levels} for units in (1, 2, 12, 53)] + [
        {"on_hand": 0}
    ]
    status_df = positions.stock_status(
        spark, write_dataset(tmp_path, stock_snapshots=snapshots)
    )
    assert [row[4:] for row in sorted(status_df.collect())] == [
        (-1, 4, True, True, False, 46),
        (0, 5, True, True, False, 45),
        (10, 15, False, False, False, 0),
        (51, 56, False, False, True, 0),
        (0, 0, True, False, False, 0),
    ]


def test_same_day_recount_ends_stockout(spark, tmp_path):
    snapshots = counts(
        (january(1), 0), (january(9), -1), (january(9), 4), (january(20), 0)
    )
    assert sorted(
        stockouts.stockout_runs(
            spark, write_dataset(tmp_path, stock_snapshots=snapshots)
        ).collect()
    ) == [
        (1, 1, 1, january(1), january(9), 2, january(9), 8),
        (4, 1, 1, january(20), january(20), 1, None, None),
    ]


def test_lost_sales_estimate_uses_in_stock_sales_rate(spark, tmp_path):
    snapshots = counts(("2024-12-17", 5), ("2024-12-27", 0))
    sales = make_sales_rows(("2024-12-16", 9), ("2024-12-17", 4), ("2024-12-27", 9))
    df = stockouts.lost_sales_estimate(
        spark,
        write_dataset(tmp_path, stock_snapshots=snapshots, sale_transactions=sales),
    )
    assert df.collect() == [(1, 1, 5, 10, 4, 2.0, 200.0)]


def test_shrinkage_is_stock_decrease_not_explained_by_sales(spark, tmp_path):
    snapshots = counts(
        (january(1), 20), (january(5), 1), (january(5), 12), (january(9), 30)
    )
    sales = make_sales_rows((january(1), 7), (january(2), 2), (january(5), 3))
    df = positions.stock_shrinkage(
        spark,
        write_dataset(tmp_path, stock_snapshots=snapshots, sale_transactions=sales),
    )
    assert df.collect() == [(1, 1, january(5), january(1), 5, 3)]


def test_reorders_only_below_min_level_plus_lead_time_demand(spark, tmp_path):
    levels = {"min_level": 10, "max_level": 40, "in_transit": 3}
    data_dir = write_dataset(
        tmp_path,
        providers=[{"lead_days": 9}],
        articles=[{}],
        stock_snapshots=[
            {"store_id": store, "on_hand": units, **levels}
            for store, units in ((1, 12), (2, 13))
        ],
        sale_transactions=[
            {"store_id": store, "sold_on": "2024-10-03", "quantity": 30}
            for store in (1, 2)
        ],
    )
    assert_same_rows(
        supply.replenishment_list(spark, data_dir).collect(),
        [(1, 1, 1, 12, 3, 1 / 3, 3.0, 25)],
    )


def test_transfer_plan_fills_largest_shortage_from_largest_surplus_first(
    spark, tmp_path
):
    on_hand = {1: 17, 2: 13, 3: 2, 4: 6, 5: 99}
    snapshots = [
        {"store_id": store, "on_hand": units, "min_level": 10}
        for store, units in on_hand.items()
    ]
    data_dir = write_dataset(
        tmp_path, stores=[{}, {}, {}, {}, {"is_active": 0}], stock_snapshots=snapshots
    )
    assert sorted(supply.stock_transfer_plan(spark, data_dir).collect()) == [
        (1, 1, 3, 7),
        (1, 2, 3, 1),
        (1, 2, 4, 2),
    ]


def test_stock_count_backlog_reports_reasons(spark, tmp_path):
    counts_by_store = {
        2: ("2024-12-20", 4),
        3: ("2024-12-02", 5),
        4: ("2024-12-03", 5),
        5: ("2024-12-30", 0),
    }
    data_dir = write_dataset(
        tmp_path,
        stock_snapshots=[
            {"store_id": store, **counts(count)[0]}
            for store, count in counts_by_store.items()
        ],
        sale_transactions=[
            {"store_id": store, "sold_on": "2024-12-30", "quantity": 5}
            for store in range(1, 6)
        ],
    )
    reasons = collect_by_key(
        positions.stock_count_backlog(spark, data_dir), "store_id", "reason"
    )
    assert reasons == {1: "never_counted", 2: "sold_beyond_stock", 3: "overdue"}


def test_stock_count_backlog_includes_all_sales_since_last_count(spark, tmp_path):
    sales = make_sales_rows(("2024-07-01", 50), ("2024-12-01", 1)) + [
        {"store_id": 2, **make_sales_rows(("2024-07-01", 11))[0]}
    ]
    snapshots = [
        {"store_id": store, **counts(("2024-06-01", 10))[0]} for store in (1, 2)
    ]
    data_dir = write_dataset(
        tmp_path, stock_snapshots=snapshots, sale_transactions=sales
    )
    backlog = collect_by_key(
        positions.stock_count_backlog(spark, data_dir), "store_id", "reason", "units"
    )
    assert backlog == {1: ("sold_beyond_stock", 51), 2: ("sold_beyond_stock", 11)}


def test_weeks_without_sales_lower_smoothed_demand(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        sale_transactions=make_sales_rows(("2024-12-08", 10), ("2024-12-16", 13)),
    )
    expected = (1, 1, date(2024, 12, 2), 4, 7.2, (10 + 5 + 9) / 3)
    assert_same_rows(
        demand.smoothed_weekly_demand(spark, data_dir).collect(), [expected]
    )


def test_return_checks_flag_each_mismatch_with_sale(spark, tmp_path):
    overrides = [
        {"refund_amount": "100.01"},
        {"returned_on": "2023-12-31"},
        {"article_id": 2},
        {"store_id": 2},
        {"quantity": 2},
        {"refund_amount": "100.02"},
        {"sale_id": 8},
        {"sale_id": None},
    ]
    returns = [{"sale_id": 1} | override for override in overrides]
    data_dir = write_dataset(
        tmp_path, sale_transactions=[{"sale_id": 1}] * 2, sale_returns=returns
    )
    results = sorted(return_checks(spark, data_dir).collect())
    flags = [
        ",".join(name for name, value in row.asDict().items() if value is True)
        for row in results
    ]
    assert flags == [
        "",
        "before_sale",
        "wrong_article",
        "wrong_store",
        "over_quantity",
        "over_refund",
        "",
        "",
    ]
    assert [row.link_state for row in results] == ["linked"] * 6 + [
        "orphan",
        "no_receipt",
    ]


def test_over_returned_sales_finds_first_excess_return_by_date(spark, tmp_path):
    return_specs = [
        (9, 1, None),
        (2, 3, "refunded"),
        (1, 5, "rejected"),
        (12, 1, "returned"),
    ]
    returns = [
        {"sale_id": 1, "returned_on": january(day), "quantity": units, "status": status}
        for day, units, status in return_specs
    ]
    data_dir = write_dataset(
        tmp_path, sale_transactions=[{"quantity": 3}], sale_returns=returns
    )
    assert over_returned_sales(spark, data_dir).collect() == [
        (1, None, 3, 3, 5, 1, january(9))
    ]


def test_article_starting_at_80_percent_cumulative_share_is_class_b(spark, tmp_path):
    sales = [
        {"article_id": article, "quantity": units}
        for article, units in enumerate((80, 15, 5, 0, -4), 1)
    ]
    classes_df = article_abc_classes(
        spark, write_dataset(tmp_path, sale_transactions=sales)
    )
    assert collect_by_key(classes_df, "article_id", "abc_class") == {
        1: "A",
        2: "B",
        3: "C",
    }


def test_discount_elasticity_recovers_known_regression_coefficients(spark, tmp_path):
    sales = [
        {"discount_pct": 0, "quantity": 16},
        {"discount_pct": 20, "quantity": 25},
    ] * 15
    elasticity_df = discount_elasticity(
        spark, write_dataset(tmp_path, sale_transactions=sales)
    )
    assert_same_rows(elasticity_df.collect(), [(1, 30, -2.0, math.log(16), 1.0)])


def test_price_equal_to_iqr_fence_is_not_an_outlier(spark, tmp_path):
    sales = [{"unit_price": price} for price in (70, 100, 105, 110, "140.01")]
    df = price_outliers(spark, write_dataset(tmp_path, sale_transactions=sales))
    assert collect_by_key(
        df, "sale_id", "lower_fence", "upper_fence", "outlier_side"
    ) == {5: (70, 140, "high")}


def test_duplicate_audit_classifies_duplicate_ids(spark, tmp_path):
    weights = {1: [math.nan] * 3, 2: [None, 1.0], 3: [1.0, 2.0], 4: [1.0]}
    articles = [
        {"article_id": article, "weight_kg": weight}
        for article in weights
        for weight in weights[article]
    ]
    audit_df = duplicate_audit(spark, write_dataset(tmp_path, articles=articles))
    assert collect_by_key(audit_df, "record_id", "duplicate_kind") == {
        1: "exact",
        2: "nulls_only",
        3: "conflict",
    }


def test_duplicate_articles_are_grouped_transitively_ignoring_missing_values(
    spark, tmp_path
):
    match_keys = [
        ("1", "Tea"),
        (" 1", "Rice"),
        ("2", " RICE "),
        ("NA", "null"),
        ("NA", "null"),
        ("tea", "2"),
    ]
    articles = [
        {"barcode": barcode, "description": description}
        for barcode, description in match_keys
    ]
    groups_df = duplicate_article_groups(
        spark, write_dataset(tmp_path, articles=articles)
    )
    assert values(groups_df.orderBy("article_id"), "group_id") == [1, 1, 1, 4, 5, 6]


def test_unusual_sales_days_flags_missing_and_duplicate_uploads(spark, tmp_path):
    start = january(1)
    daily_counts = [19, 21] * 15 + [0] + [19, 21] * 15 + [40]
    sales = [
        {"sold_on": start + timedelta(day)}
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    data_dir = write_dataset(tmp_path, stores=[{}, {}], sale_transactions=sales)
    df = unusual_sales_days(
        spark, data_dir, start=start, end=start + timedelta(len(daily_counts) - 1)
    )
    assert sorted(df.collect()) == [
        (1, january(31), 0, 20, "missing"),
        (1, date(2024, 3, 2), 40, 20, "high"),
    ]


def test_unusual_sales_days_flags_every_day_of_long_outage_and_replayed_week(
    spark, tmp_path
):
    daily_counts = (
        [190, 210] * 14 + [0] * 7 + [200] * 10 + [0] + [190, 210] * 14 + [400] * 7
    )
    sales = [
        {"sold_on": january(1) + timedelta(day)}
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    data_dir = write_dataset(tmp_path, stores=[{}], sale_transactions=sales)
    df = unusual_sales_days(
        spark,
        data_dir,
        start=january(1),
        end=january(1) + timedelta(len(daily_counts) - 1),
    )
    assert sorted(values(df, "verdict")) == ["high"] * 7 + ["missing"] * 8
