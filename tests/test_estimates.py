"""Tests comparing sketch-based estimates with exact results."""

import math
from collections import defaultdict

import pytest

from tests.support import collect_by_key, run_reference_query, get_dataset_path
from tillhouse.plans.members.activity import approx_distinct_members, roll_up_buyers
from tillhouse.plans.quality.outliers import PERCENTILES, approx_amount_percentiles
from tillhouse.plans.quality.profiles import approx_column_cardinality
from tillhouse.sources.lake import Lake


@pytest.fixture(params=["given", "awkward", "empty"])
def data_dir(request):
    return (
        get_dataset_path("sf0.1")
        if request.param == "given"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def test_approx_distinct_members_is_within_tolerance_at_every_grain(
    spark, data_dir, lake_dir
):
    query = """
        SELECT store_id, date_trunc('month', sold_on)::DATE AS month, count(*), count(DISTINCT member_id)
        FROM sale_transactions WHERE member_id IS NOT NULL GROUP BY CUBE (store_id, month) HAVING count(*) > 0
    """
    expected = {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05, abs=2))
        for row in run_reference_query(query, data_dir)
    }
    estimates = approx_distinct_members(spark, data_dir, lake_dir=lake_dir).collect()
    assert {row[1:3]: row[3:] for row in estimates} == expected
    assert all(
        ("store" in row.grain, "month" in row.grain) == (bool(row[1]), bool(row[2]))
        for row in estimates
    )


def test_stored_sketches_support_new_rollups_without_rescanning_sales(spark, lake_dir):
    data_dir = get_dataset_path("sf0.01")
    approx_distinct_members(spark, data_dir, lake_dir=lake_dir)
    summer_df = (
        Lake(spark, lake_dir)
        .table("gold", "buyer_sketches")
        .read()
        .where("month(month_start) IN (7, 8)")
    )
    query = "SELECT count(DISTINCT member_id) FROM sale_transactions WHERE month(sold_on) IN (7, 8)"
    [(expected,)] = run_reference_query(query, data_dir)
    assert roll_up_buyers(summer_df).where(
        "grain = 'total'"
    ).first().approx_members == pytest.approx(expected, rel=0.05)


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    amounts = defaultdict(list)
    for store, amount in run_reference_query(
        "SELECT store_id, amount::DOUBLE FROM sales ORDER BY amount", data_dir
    ):
        amounts[store].append(amount)
        amounts[None].append(amount)
    estimates = approx_amount_percentiles(spark, data_dir).collect()
    assert {row.store_id: row.sale_count for row in estimates} == {
        store: len(vals) for store, vals in amounts.items()
    }
    for store, count, *store_estimates in estimates:
        for percentile, estimate in zip(PERCENTILES, store_estimates):
            lower_index = max(math.floor((percentile / 100 - 0.005) * count) - 1, 0)
            upper_index = min(math.ceil((percentile / 100 + 0.005) * count), count - 1)
            assert (
                amounts[store][lower_index] - 0.01
                <= estimate
                <= amounts[store][upper_index] + 0.01
            )


def test_approx_cardinality_is_within_tolerance_and_capped_at_non_null_count(
    spark, data_dir
):
    query = """
        SELECT table_name || '.' || column_name, count(value), count(DISTINCT value)
        FROM model_columns LEFT JOIN cells USING (table_name, column_name) GROUP BY 1
    """
    expected = {
        name: (non_null, pytest.approx(count, rel=0.05, abs=2))
        for name, non_null, count in run_reference_query(query, data_dir)
    }
    profile_df = approx_column_cardinality(spark, data_dir).selectExpr(
        "table_name || '.' || column_name AS name", "*"
    )
    actual = collect_by_key(profile_df, "name", "filled_count", "approx_distinct")
    assert actual == expected
    assert all(
        min(non_null, 1) <= distinct <= non_null
        for non_null, distinct in actual.values()
    )
