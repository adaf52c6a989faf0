"""Reconciliation of returns with the sales they reference, and return rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    net_amount,
    days_between,
    is_accepted_return,
    zero_if_null,
    divide_if_positive,
    sum_columns,
)
from tillhouse.model import RETURNS, SALES
from tillhouse.operators.frames import explode_records, union_all, cast_to_double
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import with_window_columns, running_sum, total
from tillhouse.operators.skew import HotKeys
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.folders import materialize

# Return rate breakdowns, mapped to their columns. The id breakdowns also apply to sales.
ID_BREAKDOWNS = {"article": "article_id", "store": "store_id"}
LABEL_BREAKDOWNS = {"reason": "reason", "channel": "channel", "status": "status"}


def return_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each return to the sale it references and flag any mismatches.

    Mismatches suggest data entry errors or fraud, so they are reported and no return is dropped.
    """
    data = Dataset(spark, data_dir)
    sale_struct = F.struct(
        "sold_on", "article_id", "store_id", "quantity", net_amount().alias("paid")
    )
    link_state_sql = "CASE WHEN sale_id IS NULL THEN 'no_receipt' WHEN sale IS NULL THEN 'orphan' ELSE 'linked' END"
    return (
        _with_referenced_sale(data.raw(RETURNS), data, sale_struct)
        .withColumn("days_after_sale", days_between("sale.sold_on", "returned_on"))
        .selectExpr(
            "return_id",
            "sale_id",
            f"{link_state_sql} AS link_state",
            "days_after_sale",
            "days_after_sale < 0 AS before_sale",
            "article_id != sale.article_id AS wrong_article",
            "store_id != sale.store_id AS wrong_store",
            "quantity > sale.quantity AS over_quantity",
            # Allow a one-cent tolerance, since refunds are rounded to cents and the paid amount isn't.
            "IF(sale IS NULL, NULL, coalesce(refund_amount - 0.01 > sale.paid, false)) AS over_refund",
        )
    )


def over_returned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales with more units returned than sold, and the first return to push the total over the limit.

    Individually valid returns can add up to more than the quantity sold. Rejected returns are excluded.
    """
    data = Dataset(spark, data_dir)
    returns = data.raw(RETURNS).where(
        is_accepted_return() & F.col("sale_id").isNotNull()
    )
    cumulative_returns = with_window_columns(
        returns.select("sale_id", "returned_on", "return_id", "quantity"),
        HotKeys.find(returns, ["sale_id"]),
        ["returned_on", "return_id"],
        units_so_far=running_sum("quantity"),
        return_count=total(F.lit(1)),
        units_returned=total("quantity"),
    )
    return (
        _with_referenced_sale(
            cumulative_returns, data, F.struct("member_id", "quantity")
        )
        .where("units_so_far > sale.quantity")
        .groupBy(
            "sale_id",
            "sale.member_id",
            F.expr("sale.quantity AS units_sold"),
            "return_count",
            "units_returned",
        )
        .agg(
            F.expr(
                "min(struct(returned_on, return_id)).return_id AS first_excess_return_id"
            ),
            F.expr("min(returned_on) AS first_excess_on"),
        )
    )


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report returns, units, refunds and the return rate by article, store, reason, channel and status.

    Article and store rates divide by their own units sold; reason, channel and status rates by total units sold.
    """
    data = Dataset(spark, data_dir)
    grouped_sales = data.merged(SALES).groupingSets(
        [[column] for column in ID_BREAKDOWNS.values()], *ID_BREAKDOWNS.values()
    )
    sales_by_group = materialize(
        grouped_sales.agg(F.sum("quantity").alias("units_sold"))
    ).selectExpr(
        "IF(article_id IS NULL, 'store', 'article') AS breakdown",
        "string(coalesce(article_id, store_id)) AS group_value",
        "units_sold",
    )
    groups = {
        name: F.col(column).cast("string")
        for name, column in (ID_BREAKDOWNS | LABEL_BREAKDOWNS).items()
    }
    exploded_returns = data.raw(RETURNS).select(
        explode_records(
            {"breakdown": name, "group_value": value} for name, value in groups.items()
        ),
        F.lit(1).alias("return_count"),
        F.col("quantity").alias("units_returned"),
        F.col("refund_amount").alias("refunds"),
    )
    total_units = sales_by_group.agg(
        F.expr("sum(IF(breakdown = 'store', units_sold, 0))")
    ).scalar()
    units_sold = F.when(
        F.col("breakdown").isin(*ID_BREAKDOWNS), F.col("units_sold")
    ).otherwise(zero_if_null(total_units))
    rates = (
        union_all([exploded_returns, sales_by_group])
        .groupBy("breakdown", "group_value")
        .agg(*sum_columns("return_count", "units_returned", "refunds", "units_sold"))
        .withColumn("units_sold", units_sold)
        .withColumn("return_rate", divide_if_positive("units_returned", "units_sold"))
    )
    return cast_to_double(rates, "refunds")


def _with_referenced_sale(
    returns: DataFrame, data: Dataset, sale_struct: Column
) -> DataFrame:
    """Add the referenced sale as the struct column `sale`, which is null if `sale_id` has no match."""
    sales = data.merged(SALES, only=data.raw(RETURNS)).select(
        "sale_id", sale_struct.alias("sale")
    )
    return lookup(
        returns, sales, "sale_id", spread_by="return_id", like=data.raw(RETURNS)
    )
