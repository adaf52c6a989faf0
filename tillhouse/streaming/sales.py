"""Streaming deduplication and incremental aggregation of sales."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    days_between,
    sales_totals,
    sum_columns,
    total_net_amount,
)
from tillhouse.model import START_DATE, END_DATE, MEMBERS, SALES
from tillhouse.operators.dedupe import deduplicate_by_id, merge_duplicates
from tillhouse.operators.frames import cast_to_double
from tillhouse.sources.commits import AppendTable, KeyedTable
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.lake import Lake
from tillhouse.streaming.runner import (
    MAX_FILES_PER_TRIGGER,
    MONTH_COLUMN,
    month_partition_filter,
    run_stream,
    with_month,
)

# Rows that match on these columns and on the grouping keys are duplicates of the same sale.
SALE_DEDUP_KEYS = ("sale_id", "sold_on", "quantity", "unit_price", "discount_pct")


def stream_sales_dedupe(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain a silver table with one record per sale, merging conflicting duplicates as they arrive.

    Merged records can be merged again by the same rule, so a batch is upserted without reading the table.
    """
    silver_table = streamed_sales_table(Lake.at(spark, lake_dir))
    run_stream(
        Dataset(spark, data_dir).stream(SALES, max_files),
        partial(upsert_sales, silver_table),
        silver_table,
        every_seconds,
    )
    return silver_table.read()


def streamed_sales_table(lake: Lake) -> KeyedTable:
    """Return the deduplicated sales table, where `source_rows` counts the rows merged into each record."""

    def merge_sales(df: DataFrame) -> DataFrame:
        return merge_duplicates(df, SALES.id, source_rows=F.sum("source_rows"))

    schema = f"{SALES.schema}, source_rows bigint"
    return KeyedTable(
        lake.spark,
        lake.path("silver", "streamed_sales"),
        schema,
        keys=[SALES.id],
        combine=merge_sales,
    )


def upsert_sales(table: KeyedTable, batch: DataFrame, number: int) -> None:
    table.commit(
        deduplicate_by_id(
            batch.withColumn("source_rows", F.lit(1)), SALES.id, table.combine
        ),
        number,
    )


def stream_store_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain daily totals per store, counting duplicates once and attributing late rows to their sale date.

    Each batch adds only the sales not seen in earlier batches, so totals never need a full recompute.
    """
    lake = Lake.at(spark, lake_dir)
    group_keys = ["store_id", "sold_on"]
    totals_table = KeyedTable(
        spark,
        lake.path("gold", "store_days"),
        "store_id bigint, sold_on date, sale_count bigint, units bigint, revenue decimal(38,6)",
        keys=group_keys,
        combine=lambda parts: parts.groupBy(*group_keys).agg(
            *sum_columns("sale_count", "units", "revenue")
        ),
    )

    def process_batch(batch: DataFrame, number: int) -> None:
        new_sales = deduplicate_across_batches(
            batch, number, lake.path("state", "store_days_sales")
        )
        totals_table.commit(new_sales.groupBy(*group_keys).agg(*sales_totals()), number)

    sales = (
        Dataset(spark, data_dir)
        .stream(SALES, max_files)
        .select("store_id", *SALE_DEDUP_KEYS)
    )
    run_stream(sales, process_batch, totals_table, every_seconds)
    return cast_to_double(totals_table.read(), "revenue")


def stream_member_rfm_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    start: date = START_DATE,
    end: date = END_DATE,
    max_files: int = MAX_FILES_PER_TRIGGER,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain each member's recency, frequency and monetary value for RFM scoring.

    Duplicates count once, and a late sale never moves the last purchase date back. A sale counts only if its
    member exists in the members table when its batch runs.
    """
    dataset = Dataset(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    schema = "member_id bigint, first_sold_on date, last_sold_on date, frequency bigint, monetary decimal(38,6)"
    totals_table = KeyedTable(
        spark,
        lake.path("gold", "member_totals"),
        schema,
        keys=["member_id"],
        combine=_merge_purchase_totals,
    )

    def process_batch(batch: DataFrame, number: int) -> None:
        new_sales = deduplicate_across_batches(
            batch, number, lake.path("state", "member_totals_sales")
        )
        batch_totals = new_sales.groupBy("member_id").agg(
            F.min("sold_on").alias("first_sold_on"),
            F.max("sold_on").alias("last_sold_on"),
            F.count("*").alias("frequency"),
            total_net_amount().alias("monetary"),
        )
        totals_table.commit(
            batch_totals.join(dataset.ids(MEMBERS), "member_id", "left_semi"), number
        )

    sales = dataset.stream(SALES, max_files).where(
        F.col("member_id").isNotNull() & F.col("sold_on").between(start, end)
    )
    run_stream(
        sales.select("member_id", *SALE_DEDUP_KEYS),
        process_batch,
        totals_table,
        every_seconds,
    )
    recency = days_between("last_sold_on", end).alias("recency_days")
    member_totals = cast_to_double(totals_table.read(), "monetary")
    return member_totals.select(
        "member_id", "first_sold_on", "last_sold_on", recency, "frequency", "monetary"
    )


def deduplicate_across_batches(
    batch: DataFrame, number: int, state_path: str
) -> DataFrame:
    """Return the distinct sales rows not seen in earlier batches, and append them to the state table.

    Rows must not contain nulls. Duplicates share a sale date, so only the state partitions for the batch's
    months are read.
    """
    df = with_month(batch.distinct(), "sold_on")
    state_table = AppendTable(
        batch.sparkSession, state_path, df.schema.toNullable().toDDL(), [MONTH_COLUMN]
    )
    if number > 0:
        # A small batch is broadcast in this join, so the state table is scanned without a shuffle.
        seen_df = (
            state_table.read(before=number)
            .where(month_partition_filter(batch, "sold_on"))
            .join(df, df.columns, "left_semi")
        )
        df = df.join(seen_df, df.columns, "left_anti")
    return state_table.commit(df, number)


def _merge_purchase_totals(parts: DataFrame) -> DataFrame:
    first_sold_on = F.min("first_sold_on").alias("first_sold_on")
    last_sold_on = F.max("last_sold_on").alias("last_sold_on")
    return parts.groupBy("member_id").agg(
        first_sold_on, last_sold_on, *sum_columns("frequency", "monetary")
    )
