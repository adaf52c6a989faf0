"""Data quality gates: quarantine invalid sales and score the fact tables against their declared failure rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import model
from tillhouse.functions.measures import safe_divide, within_rate
from tillhouse.functions.text import is_clock_time
from tillhouse.model import PRIMARY_MEASURE_COLUMNS, SALES, Table
from tillhouse.operators.frames import explode_records, union_all
from tillhouse.operators.ids import compute_id_stats
from tillhouse.operators.profile import count_nulls
from tillhouse.operators.rules import (
    check_references,
    failed_rules_column,
    is_out_of_range,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.lake import WriteDistribution, Lake

SALE_RANGE_RULES = {
    "bad_date": "sold_on",
    "bad_discount": "discount_pct",
    "bad_price": "unit_price",
    "bad_quantity": "quantity",
}


def quarantine_sales(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Split sales into clean and quarantined records, listing every rule each sale failed.

    The output is the `destination=clean` and `destination=quarantine` partitions of the sales table in the lake's
    `checked` zone. Both are written in a single pass with all columns, so each sale is in exactly one partition.
    """
    data = Dataset(spark, data_dir)
    sales, rules = check_references(
        data.merged(SALES), SALES, data, spread_by="sale_id"
    )
    rules |= {
        rule: is_out_of_range(SALES, column)
        for rule, column in SALE_RANGE_RULES.items()
    }
    rules["bad_time"] = ~is_clock_time(F.col("sold_at"))
    destination = F.expr("IF(size(failed_rules) = 0, 'clean', 'quarantine')")
    checked = sales.select(*SALES.columns, failed_rules_column(rules)).withColumn(
        "destination", destination
    )
    stored = (
        Lake.at(spark, lake_dir)
        .table("checked", SALES.name, "destination", gather=WriteDistribution.NOT)
        .replace(checked)
    )
    return stored.select("sale_id", "failed_rules", "destination")


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sales, stock and returns on duplicates, null text, out-of-range values and referential integrity.

    A rule passes if its failure rate is within the rate declared in the model, so the twelve rows show at a
    glance whether data quality has degraded.
    """
    data = Dataset(spark, data_dir)
    scores = union_all(
        run_concurrently(
            spark,
            lambda table: _compute_rule_counts(data, table),
            PRIMARY_MEASURE_COLUMNS,
        )
    )
    return scores.select(
        "table_name",
        "rule_name",
        "checked_count",
        "failure_count",
        safe_divide("failure_count", "checked_count").alias("failure_rate"),
        "declared_rate",
        within_rate(
            F.col("failure_count"), F.col("checked_count"), F.col("declared_rate")
        ).alias("passed"),
    )


def _compute_rule_counts(data: Dataset, table: Table) -> DataFrame:
    """Compute the counts for all four rules in a single pass over the table."""
    joined, orphan_conditions = check_references(data.raw(table), table, data)
    has_range_violation = is_out_of_range(table, table.date_column) | is_out_of_range(
        table, PRIMARY_MEASURE_COLUMNS[table]
    )
    failures = {
        "null_cells": count_nulls(table.text_columns),
        "rows_outside": has_range_violation.cast("int"),
        "broken_rows": F.greatest(*orphan_conditions.values()).cast("int"),
    }
    row_count = F.col("row_count")
    field_names = ("rule_name", "declared_rate", "checked_count", "failure_count")
    rules = [
        (
            "duplicate",
            model.DUPLICATE_RATE,
            row_count,
            row_count - F.col("distinct_ids"),
        ),
        (
            "null_text",
            model.NULL_RATE,
            row_count * len(table.text_columns),
            F.col("null_cells"),
        ),
        ("out_of_range", model.OUT_OF_RANGE_RATE, row_count, F.col("rows_outside")),
        (
            "broken_reference",
            model.BROKEN_REFERENCE_RATE,
            row_count,
            F.col("broken_rows"),
        ),
    ]
    counts = compute_id_stats(
        joined.withColumns(failures), table.id, added=list(failures)
    )
    return counts.select(
        F.lit(table.name).alias("table_name"),
        explode_records(dict(zip(field_names, rule)) for rule in rules),
    )
