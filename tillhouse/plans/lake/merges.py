"""Jobs that merge new data into existing tables. Each job is safe to interrupt at any point and rerun."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import days_between, month_of
from tillhouse.model import ARTICLES, END_DATE, MEMBERS, SALES
from tillhouse.operators.dedupe import get_latest_per_key
from tillhouse.operators.frames import union_all
from tillhouse.operators.ordered import (
    lead_value,
    with_window_columns,
    lag_value,
    running_sum,
)
from tillhouse.operators.skew import HotKeys
from tillhouse.sources.commits import KeyedTable
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.folders import materialize
from tillhouse.sources.lake import Lake
from tillhouse.sources.landing import DELIVERY_ORDER, Delivery


def upsert_delivered_sales(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Upsert delivered corrections and new sales into the sales table, keeping the latest delivered version.

    Each stored row records its source line. An incoming line is applied only if it is newer, so
    the upsert is idempotent and files can be applied in any order.
    """
    dataset = Dataset(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    schema = f"{SALES.schema}, row_origin string, received_at timestamp_ntz, file_id bigint, line_no bigint"
    sales_table = KeyedTable(
        spark, lake.path("silver", "current_sales"), schema, keys=[SALES.id]
    )
    if sales_table.next_commit() == 0:
        sales_table.commit(
            dataset.merged(SALES).withColumn("row_origin", F.lit("kept"))
        )

    delivery = Delivery.of(dataset, SALES).stored()
    delivery_order = F.struct(*DELIVERY_ORDER)
    lake.table("quarantine", "sales_lines").append_new(
        delivery.rejected(), ["file_id", "line_no"]
    )
    stored_df = sales_table.read().join(
        delivery.rows().select("sale_id").distinct(), "sale_id", "left_semi"
    )
    changes_df = (
        delivery.latest()
        .join(
            stored_df.select(
                "sale_id", "row_origin", delivery_order.alias("stored_line")
            ),
            "sale_id",
            "left",
        )
        .where(F.isnull("stored_line") | (delivery_order > F.col("stored_line")))
        .withColumn(
            "row_origin",
            F.expr("IF(row_origin IN ('kept', 'updated'), 'updated', 'inserted')"),
        )
    )
    sales_table.commit(changes_df)
    return sales_table.read().drop(*DELIVERY_ORDER)


def upsert_member_last_purchase(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    as_of: date = END_DATE,
) -> DataFrame:
    """Update members' last purchase dates from sales, and insert buyers missing from the member table.

    Dates after `as_of` are treated as invalid in both the sales and member tables. Only changed rows are written.
    """
    dataset = Dataset(spark, data_dir)
    path = Lake.at(spark, lake_dir).path("silver", "current_members")
    members_table = KeyedTable(spark, path, MEMBERS.schema, keys=[MEMBERS.id])
    if members_table.next_commit() == 0:
        members_table.commit(dataset.raw(MEMBERS))

    stored_df = members_table.read().withColumn("was_stored", F.lit(True))
    last_purchases_df = (
        dataset.merged(SALES)
        .where(F.col("member_id").isNotNull() & (F.col("sold_on") <= as_of))
        .groupBy("member_id")
        .agg(F.max("sold_on").alias("last_sold_on"))
    )
    stored_date = F.col("last_purchase_on")
    latest_date = F.greatest("last_sold_on", F.when(stored_date <= as_of, stored_date))
    row_action = F.when(F.isnull("was_stored"), "inserted").when(
        ~latest_date.eqNullSafe(stored_date), "updated"
    )
    changes_df = materialize(
        stored_df.join(last_purchases_df, "member_id", "full")
        .withColumns({"row_action": row_action, "last_purchase_on": latest_date})
        .where("row_action IS NOT NULL")
    )
    members_table.commit(changes_df)
    merged_df = members_table.read().join(
        changes_df.select("member_id", "row_action"), "member_id", "left"
    )
    return merged_df.selectExpr(
        "member_id",
        "registered_on",
        "last_purchase_on",
        "coalesce(row_action, 'unchanged') AS row_action",
    )


def article_price_history(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each article's list price and active flag from catalogue deliveries.

    The history is rebuilt from the catalogue and all deliveries on every run, so late-arriving deliveries
    are ordered correctly and duplicate deliveries add no versions.
    """
    dataset = Dataset(spark, data_dir)
    tracked_columns = ["list_price", "is_active"]
    lines_df = (
        Delivery.of(dataset, ARTICLES)
        .rows()
        .select("article_id", *tracked_columns, *DELIVERY_ORDER)
    )
    delivered_df = get_latest_per_key(
        lines_df, ["article_id", "received_at"], ["file_id", "line_no"]
    )
    # Baseline catalogue rows have a null `valid_from`, so they sort first.
    states_df = materialize(
        union_all([dataset.merged(ARTICLES), delivered_df]).selectExpr(
            "article_id", *tracked_columns, "received_at AS valid_from"
        )
    )
    hot_keys = HotKeys.find(states_df, ["article_id"])
    state = F.struct(*tracked_columns)
    changes_df = with_window_columns(
        states_df, hot_keys, ["valid_from"], before=lag_value(state)
    ).where(~state.eqNullSafe(F.col("before")))
    versions_df = with_window_columns(
        changes_df,
        hot_keys,
        ["valid_from"],
        version_no=running_sum(F.lit(1)),
        valid_to=lead_value("valid_from"),
    )
    history_df = versions_df.selectExpr(
        "article_id",
        "int(version_no) AS version_no",
        *tracked_columns,
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
    return (
        Lake.at(spark, lake_dir)
        .table("silver", "article_price_history")
        .replace(history_df)
    )


def append_late_sales_by_month(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Append delivered sales that aren't stored yet to their month partitions, and count late arrivals.

    New sales are written as new files in their partition; existing files are never rewritten.
    """
    dataset = Dataset(spark, data_dir)
    sales_table = Lake.at(spark, lake_dir).table(
        "silver", "sales_by_month", "sale_month"
    )

    def append_new_sales(sales_df: DataFrame) -> DataFrame:
        incoming_df = sales_df.select(
            *SALES.columns, "received_at", month_of("sold_on").alias("sale_month")
        )
        return sales_table.append_new(incoming_df, [SALES.id])

    if not sales_table.exists():
        append_new_sales(
            dataset.merged(SALES).withColumn(
                "received_at", F.lit(None).cast("timestamp_ntz")
            )
        )
    stored_df = append_new_sales(Delivery.of(dataset, SALES).latest())
    return stored_df.groupBy("sale_month").agg(
        F.count("*").alias("sale_count"),
        F.sum("quantity").alias("units"),
        F.count("received_at").alias("added_count"),
        F.count_if(days_between("sold_on", F.to_date("received_at")) > 1).alias(
            "late_count"
        ),
    )
