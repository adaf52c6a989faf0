"""Streaming join of returns to sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import days_between
from tillhouse.model import RETURNS, SALES
from tillhouse.operators.dedupe import merge_duplicates
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.sources.commits import AppendTable, KeyedTable
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.folders import materialize
from tillhouse.sources.lake import Lake
from tillhouse.streaming.runner import (
    MAX_FILES_PER_TRIGGER,
    MONTH_COLUMN,
    month_partition_filter,
    run_stream,
    with_month,
)


def stream_return_matching(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    window_days: int = 30,
    max_files: int = MAX_FILES_PER_TRIGGER,
    every_seconds: int | None = None,
) -> DataFrame:
    """Match each return to its sale within the return window, regardless of arrival order.

    A return is written immediately, even if unmatched, and is updated when its sale arrives. Each side of a
    batch reads only the other side's month partitions that fall within the window of its own dates.
    """
    dataset = Dataset(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    keys = [MONTH_COLUMN, "return_id"]
    sale_schema = f"sale_id bigint, sold_on date, {MONTH_COLUMN} int"
    sale_dates_table = AppendTable(
        spark, lake.path("state", "sale_days"), sale_schema, [MONTH_COLUMN]
    )
    matches_table = KeyedTable(
        spark,
        lake.path("silver", "return_matches"),
        f"return_id bigint, returned_on date, {sale_schema}",
        [MONTH_COLUMN],
        keys=keys,
        combine=lambda versions: merge_duplicates(versions, *keys),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sale_dates = (
            batch.where("return_id IS NULL").select("sale_id", "sold_on").distinct()
        )
        new_sales = sale_dates_table.commit(with_month(sale_dates, "sold_on"), batch_id)
        new_returns = materialize(
            with_month(batch.where("return_id IS NOT NULL"), "returned_on")
        )
        candidate_sales = sale_dates_table.read().where(
            month_partition_filter(new_returns, "returned_on", days_before=window_days)
        )
        updates = _with_earliest_sale(new_returns, candidate_sales, window_days)
        if batch_id > 0:
            existing_returns = matches_table.read(before=batch_id).where(
                month_partition_filter(new_sales, "sold_on", days_after=window_days)
            )
            new_matches = _with_earliest_sale(
                existing_returns, new_sales, window_days
            ).where("sold_on IS NOT NULL")
            updates = updates.unionByName(new_matches)
        matches_table.commit(updates, batch_id)

    sales = dataset.stream(SALES, max_files).select("sale_id", "sold_on")
    returns = dataset.stream(RETURNS, max_files).select(
        "return_id", "sale_id", "returned_on"
    )
    run_stream(union_all([sales, returns]), process_batch, matches_table, every_seconds)
    state_expr = "CASE WHEN sale_id IS NULL THEN 'no_receipt' WHEN sold_on IS NULL THEN 'unmatched' ELSE 'matched' END"
    matches = matches_table.read().withColumn(
        "days_after_sale", days_between("sold_on", "returned_on")
    )
    return matches.selectExpr(
        "return_id",
        "sale_id",
        f"{state_expr} AS match_state",
        "sold_on",
        "days_after_sale",
    )


def _with_earliest_sale(
    returns: DataFrame, sales: DataFrame, window_days: int
) -> DataFrame:
    """Set each return's `sold_on` to the earliest matching sale date within the return window, or null.

    Each sale's distinct dates are collected into an array to avoid join fan-out. The array size is bounded
    by the number of calendar days.
    """
    referenced_sales = sales.join(
        returns.select("sale_id").distinct(), "sale_id", "left_semi"
    )
    sale_dates = referenced_sales.groupBy("sale_id").agg(
        F.collect_set("sold_on").alias("sale_dates")
    )
    dates_in_window = F.filter(
        "sale_dates",
        lambda day: days_between(day, "returned_on").between(0, window_days),
    )
    joined_df = lookup(returns, sale_dates, "sale_id", spread_by="return_id")
    return joined_df.withColumn("sold_on", F.array_min(dates_in_window)).drop(
        "sale_dates"
    )
