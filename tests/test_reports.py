"""Tests for the sales, member, stock and quality reports, using small inputs with hand-computed expected results."""

from datetime import date

from tests.support import (
    assert_same_rows,
    collect_by_key,
    build_landing_tables,
    write_dataset,
)
from tillhouse.jobs import JOBS

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def run_report(spark, data_dir, job, **rows):
    return JOBS[job](spark, write_dataset(data_dir, **rows))


def test_member_diff_classifies_rows_as_new_same_or_changed(spark, tmp_path):
    lines = [
        "1,2024-01-01,1,M,,,1,",
        "1,2024-01-01,1,F,,,1,",
        "2,2024-01-01,7,NA,,,1,",
        "3,2024-01-01,1,,,,1,",
    ]
    members = [{"gender": "F"}, {"gender": ""}]
    result = run_report(
        spark,
        tmp_path,
        "diff_delivered_members",
        members=members,
        **build_landing_tables(("members", lines)),
    )
    assert sorted(result.collect()) == [
        (1, 1, "same", ""),
        (2, 1, "changed", "city_id,gender"),
        (3, 1, "new", None),
    ]


def test_single_null_or_mismatched_value_widens_inferred_type(spark, tmp_path):
    lines = [f"1,{'x' * 30},,3,4.5,1", "-2,short,NA,,4,yes"]
    result = run_report(
        spark,
        tmp_path,
        "infer_csv_column_types",
        **build_landing_tables(("providers", lines)),
    )
    assert collect_by_key(
        result, "column_name", "null_count", "max_length", "sql_type"
    ) == {
        "provider_id": (0, 2, "BIGINT"),
        "legal_name": (0, 30, "NVARCHAR(60)"),
        "country": (2, None, "FLOAT"),
        "lead_days": (1, 1, "FLOAT"),
        "quality_score": (0, 3, "FLOAT"),
        "is_active": (0, 3, "NVARCHAR(50)"),
    }


def test_null_rate_equal_to_declared_threshold_is_not_flagged(spark, tmp_path):
    providers = [{}, {"legal_name": ""}] + [{"legal_name": "NA", "country": "CO"}] * 18
    result = run_report(spark, tmp_path, "null_profile", providers=providers).where(
        "table_name = 'providers'"
    )
    profile = collect_by_key(
        result, "column_name", "null_count", "null_rate", "over_declared"
    )
    assert [profile[name] for name in ("legal_name", "country")] == [
        (1, 0.05, False),
        (2, 0.1, True),
    ]


def test_cross_column_check_reports_violations_with_magnitude(spark, tmp_path):
    result = run_report(
        spark,
        tmp_path,
        "cross_column_check",
        members=[{"registered_on": "2024-01-10", "last_purchase_on": "2024-01-07"}],
        articles=[{"created_at": "2024-01-09 23:00:00"}],
        sale_transactions=[
            {"member_id": 1, "sold_on": "2024-01-09"},
            {"sold_on": "2024-01-04"},
        ],
        stock_snapshots=[
            {"min_level": 5, "max_level": 5, "on_hand": 2, "reserved": 6},
            {"min_level": 5},
        ],
    )
    assert sorted(result.collect()) == [
        ("members", 1, "purchase_before_registration", 3),
        ("sale_transactions", 1, "sale_before_registration", 1),
        ("sale_transactions", 2, "sale_before_article", 5),
        ("stock_snapshots", 1, "min_not_below_max", 0),
        ("stock_snapshots", 1, "reserved_over_on_hand", 4),
    ]


def test_quality_scorecard_counts_failures_per_rule(spark, tmp_path):
    text_fields = {"sold_at": "", "payment_type": "cash", "channel": "app"}
    sales = [
        text_fields,
        {**text_fields, "sale_id": 1},
        {**text_fields, "store_id": 8, "article_id": 9},
        {"sold_at": "10:00"},
    ]
    result = run_report(
        spark,
        tmp_path,
        "quality_scorecard",
        sale_transactions=sales,
        stores=[{}],
        articles=[{}],
    )
    sales_scorecard_df = result.where("table_name = 'sale_transactions'")
    assert collect_by_key(
        sales_scorecard_df, "rule_name", "checked_count", "failure_count", "passed"
    ) == {
        "duplicate": (4, 1, False),
        "null_text": (12, 2, False),
        "out_of_range": (4, 0, True),
        "broken_reference": (4, 1, False),
    }


def test_return_rates_divide_by_units_sold_for_each_breakdown(spark, tmp_path):
    sales = [
        {"quantity": 8},
        {"sale_id": 1, "quantity": 8},
        {"article_id": 2, "quantity": 2},
    ]
    returns = [
        {"quantity": 2, "refund_amount": 30, "reason": "defect"},
        {"article_id": 3, "quantity": 3},
    ]
    result = run_report(
        spark, tmp_path, "return_rates", sale_transactions=sales, sale_returns=returns
    )
    expected = [
        ("article", "1", 1, 2, 30.0, 8, 0.25),
        ("article", "2", 0, 0, 0.0, 2, 0.0),
        ("article", "3", 1, 3, 0.0, 0, None),
        ("reason", "defect", 1, 2, 30.0, 10, 0.2),
        ("reason", None, 1, 3, 0.0, 10, 0.3),
    ]
    assert_same_rows(
        result.where("breakdown IN ('article', 'reason')").collect(), expected
    )


def test_rfm_migration_counts_year_over_year_segment_transitions(spark, tmp_path):
    sales = [
        {"member_id": member, "sold_on": date(2023, 6, member)}
        for member in range(1, 6)
    ] + [{"member_id": 1}]
    result = run_report(
        spark,
        tmp_path,
        "rfm_segment_migration",
        members=[{}] * 5,
        sale_transactions=sales,
    )
    assert sorted(result.collect()) == [
        ("champion", "no_purchase", 2, 1),
        ("lost", "lost", 1, 0.5),
        ("lost", "no_purchase", 1, 0.5),
        ("regular", "no_purchase", 1, 1),
    ]


def test_cohort_retention_includes_months_without_buyers(spark, tmp_path):
    purchases = [
        (1, "2024-09-30"),
        (1, "2024-10-01"),
        (1, "2024-12-05"),
        (1, "2024-12-06"),
        (2, "2024-12-31"),
    ]
    sales = [{"member_id": member, "sold_on": day} for member, day in purchases]
    members = [{"registered_on": "2024-10-20"}] * 2
    result = run_report(
        spark,
        tmp_path,
        "member_cohort_retention",
        members=members,
        sale_transactions=sales,
    )
    assert collect_by_key(result, "month_offset", "retention", "revenue") == {
        0: (0.5, 100),
        1: (0, 0),
        2: (1, 300),
    }


def test_revenue_per_buyer_excludes_members_without_purchases(spark, tmp_path):
    members = [{"gender": "F"}, {"gender": "F"}, {}]
    sales = [{"member_id": member} for member in (1, 1, 1, 9, None)]
    result = run_report(
        spark,
        tmp_path,
        "member_profile_revenue",
        members=members,
        sale_transactions=sales,
    )
    metric_cols = ("member_count", "buyer_count", "revenue", "revenue_per_buyer")
    expected = {"F": (2, 1, 300, 300), None: (1, 0, 0, None)}
    assert (
        collect_by_key(result.where("breakdown = 'gender'"), "gender", *metric_cols)
        == expected
    )


def test_category_revenue_rolls_up_to_parent(spark, tmp_path):
    sales = [{"quantity": 3}, {"article_id": 2}, {"article_id": 9}]
    result = run_report(
        spark,
        tmp_path,
        "category_rollup",
        articles=[{}, {"category_l2": 2}],
        sale_transactions=sales,
    )
    expected = [
        (0, None, None, 500.0, None),
        (1, 1, None, 400.0, 0.8),
        (1, None, None, 100.0, 0.2),
        (2, 1, 1, 300.0, 0.75),
        (2, 1, 2, 100.0, 0.25),
        (2, None, None, 100.0, 1.0),
    ]
    rollup_df = result.where("depth < 3").select(
        "depth", "category_l1", "category_l2", "revenue", "parent_share"
    )
    assert_same_rows(rollup_df.collect(), expected)


def test_cube_distinguishes_null_dimension_values_from_totals(spark, tmp_path):
    sales = [
        {"channel": "app", "member_id": 1, "discount_pct": 10},
        {"member_id": 1},
        {"member_id": 2},
        {},
    ]
    result = run_report(
        spark, tmp_path, "channel_payment_cube", sale_transactions=sales
    ).where("all_payments")
    rows = result.select(
        "all_channels", "channel", "revenue", "discount_given", "member_count"
    ).collect()
    assert set(rows) == {
        (False, "app", 90, 10, 1),
        (False, None, 300, 0, 2),
        (True, None, 390, 10, 2),
    }


def test_sales_with_invalid_times_are_grouped_under_null_hour(spark, tmp_path):
    times = [
        ("2024-01-07", "23:00"),
        ("2024-01-14", "23:59"),
        ("2024-01-01", "24:00"),
        ("2024-01-01", "9:05"),
    ]
    sales = [{"sold_on": day, "sold_at": time} for day, time in times]
    result = run_report(
        spark, tmp_path, "sales_by_weekday_hour", sale_transactions=sales
    )
    assert set(result.collect()) == {
        (1, 7, 23, 2, 2, 200, 0.5),
        (1, 1, None, 2, 2, 200, 0.5),
    }


def test_snapshot_is_forward_filled_for_four_weeks_or_until_next_snapshot(
    spark, tmp_path
):
    snapshots = [
        {"snapshot_on": "2024-01-10", "on_hand": 4},
        {"snapshot_on": "2024-01-21", "on_hand": 0},
    ]
    result = run_report(
        spark,
        tmp_path,
        "stockout_days_by_category",
        articles=[{"category_l1": 3}],
        stock_snapshots=snapshots,
    )
    assert sorted(result.collect()) == [
        (JANUARY, 1, 3, 22, 11, 0.5, 1),
        (FEBRUARY, 1, 3, 17, 17, 1, 1),
    ]


def test_stock_is_classified_as_moving_dead_or_out(spark, tmp_path):
    snapshots = [
        {"store_id": store, "on_hand": units}
        for store, units in enumerate((20, 20, 0), 1)
    ]
    sales = [
        {"store_id": store, "sold_on": date(2024, 10, 4 - store), "quantity": 45}
        for store in (1, 2)
    ]
    result = run_report(
        spark,
        tmp_path,
        "stock_cover_and_dead_stock",
        stock_snapshots=snapshots,
        sale_transactions=sales,
    )
    expected = {1: ("moving", 40), 2: ("dead", None), 3: ("out", 0)}
    assert (
        collect_by_key(result, "store_id", "stock_state", "days_of_cover") == expected
    )


def test_stock_is_forward_filled_to_month_ends_without_a_snapshot(spark, tmp_path):
    result = run_report(
        spark,
        tmp_path,
        "month_end_stock_value",
        articles=[{"list_price": "2.50"}],
        stock_snapshots=[
            {"snapshot_on": "2024-11-30", "on_hand": 4},
            {"snapshot_on": "2024-12-01", "article_id": 9},
        ],
        sale_transactions=[{"sold_on": "2024-12-24", "quantity": 10}],
    )
    expected = [
        (date(2024, 11, 30), 1, 1, 4, 10, 0, 0, 0),
        (date(2024, 12, 31), 1, 2, 5, 10, 1, 10, 2),
    ]
    assert sorted(result.collect()) == expected


def test_active_providers_are_scored_on_their_own_articles(spark, tmp_path):
    result = run_report(
        spark,
        tmp_path,
        "provider_scorecard",
        providers=[{}, {}, {"is_active": 0}],
        articles=[{}, {}, {"provider_id": 3}],
        sale_transactions=[{"quantity": 3}, {"article_id": 2}, {"article_id": 3}],
        sale_returns=[{}],
        stock_snapshots=[{"on_hand": 0}, {}],
    )
    metric_cols = ("article_count", "revenue", "return_rate", "stockout_rate")
    assert collect_by_key(result, "provider_id", *metric_cols) == {
        1: (2, 400, 0.25, 0.5),
        2: (0, 0, None, None),
    }


def test_top_articles_break_ties_by_id_and_report_share_of_total_revenue(
    spark, tmp_path
):
    sales = [{"article_id": article} for article in range(1, 12)] + [
        {"article_id": 12, "quantity": 9}
    ]
    result = run_report(
        spark, tmp_path, "top_articles_per_store", sale_transactions=sales
    )
    tied_articles = {rank: (rank - 1, 0.05) for rank in range(2, 11)}
    assert collect_by_key(result, "revenue_rank", "article_id", "revenue_share") == {
        1: (12, 0.45),
        **tied_articles,
    }


def test_inferred_deliveries_are_classified_as_late_on_time_or_unsure(spark, tmp_path):
    in_transit_by_day = {1: 0, 2: 5, 4: 5, 5: 7, 8: 7, 9: 0, 20: 7}
    snapshots = [
        {"snapshot_on": date(2024, 1, day), "in_transit": units}
        for day, units in in_transit_by_day.items()
    ]
    catalogue = {"providers": [{"lead_days": 3}], "articles": [{}]}
    result = run_report(
        spark, tmp_path, "inferred_deliveries", stock_snapshots=snapshots, **catalogue
    )
    deliveries_df = result.selectExpr(
        "day(first_seen_on)",
        "day(last_seen_on)",
        "units",
        "day(received_by)",
        "verdict",
    )
    assert sorted(deliveries_df.collect()) == [
        (2, 4, 5, 5, "on_time"),
        (5, 8, 7, 9, "late"),
        (20, 20, 7, None, "unsure"),
    ]


def test_drift_compares_numeric_cdfs_and_categorical_frequencies(spark, tmp_path):
    providers = [
        {"country": country, "lead_days": days}
        for country, days in zip(("CO", "CO", "MX", "NA"), (1, 2, 3, 4))
    ]
    lines = ["5,,CO,3,4.5,1", "6,,co,40,4.5,1", "cut,line"]
    result = run_report(
        spark,
        tmp_path,
        "landed_value_drift",
        providers=providers,
        **build_landing_tables(("providers", lines)),
    )
    expected = [
        ("legal_name", 0, 0, None),
        ("country", 3, 2, 0.5),
        ("lead_days", 4, 2, 0.5),
        ("quality_score", 0, 2, None),
        ("is_active", 4, 2, 0.0),
    ]
    assert_same_rows(
        result.where("table_name = 'providers'").drop("table_name").collect(), expected
    )


def test_malformed_lines_are_counted_by_first_defect_with_an_example(spark, tmp_path):
    # The input is intentionally malformed.
    lines = ["1,,,,,1", "x,,,y,,1", '3,"open', "4,,,,,NA", "z,,,,,1"]
    result = run_report(
        spark, tmp_path, "landing_defects", **build_landing_tables(("providers", lines))
    )
    assert collect_by_key(
        result, "defect", "line_count", "example_line_no", "line_share"
    ) == {
        "bad_provider_id": (2, 3, 0.4),
        "unreadable": (1, 4, 0.2),
        "missing_is_active": (1, 5, 0.2),
    }
