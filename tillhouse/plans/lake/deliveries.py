"""Reconciliation of deliveries against the file manifest and existing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import zero_if_null, within_tolerance
from tillhouse.functions.text import true_condition_names
from tillhouse.model import LANDING_FILES, LANDING_LINES, MEMBERS
from tillhouse.operators.joins import lookup
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.landing import Delivery, is_data_line


def reconcile_deliveries(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.01
) -> DataFrame:
    """Compare each file's row count with the manifest, and flag missing, unlisted and re-sent files.

    A file truncated in transit may contain only valid rows, so only its row count reveals the problem. A file
    counts as re-sent if another with the same name arrived earlier.
    """
    dataset = Dataset(spark, data_dir)
    files_df = dataset.raw(LANDING_FILES)
    arrival_order = F.struct("received_at", "file_id")
    first_arrivals_df = files_df.groupBy("file_name").agg(
        F.min(arrival_order).alias("first_arrival")
    )
    manifest_df = lookup(
        files_df, first_arrivals_df, "file_name", spread_by="file_id"
    ).withColumn("is_resend", arrival_order > F.col("first_arrival"))
    actual_counts_df = (
        dataset.raw(LANDING_LINES)
        .groupBy("file_id")
        .agg(F.count_if(is_data_line()).alias("actual_rows"))
    )
    status = (
        F.when(F.isnull("is_resend"), "unlisted")
        .when(F.isnull("actual_rows"), "missing")
        .when(F.col("actual_rows") == F.col("expected_rows"), "exact")
        .when(
            within_tolerance("actual_rows", "expected_rows", tolerance),
            "within_tolerance",
        )
        .otherwise("difference")
    )
    return manifest_df.join(actual_counts_df, "file_id", "full").select(
        "file_id",
        "target_table",
        "expected_rows",
        zero_if_null("actual_rows").alias("actual_rows"),
        status.alias("status"),
        F.coalesce("is_resend", F.lit(False)).alias("is_resend"),
    )


def diff_delivered_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify delivered member records as new, same or changed, and list the changed columns.

    This is a dry run of merging the deliveries. Only the latest well-formed line per member is compared.
    """
    dataset = Dataset(spark, data_dir)
    diff_df = diff_records(
        Delivery.of(dataset, MEMBERS).latest(), dataset.raw(MEMBERS), MEMBERS.id
    )
    return diff_df.select("member_id", "file_id", "outcome", "changed_columns")


def diff_records(
    incoming_df: DataFrame, stored_df: DataFrame, join_key: str
) -> DataFrame:
    """Add `outcome` and `changed_columns` to `incoming_df` using null-safe equality. Keys must be unique per side."""
    value_columns = [name for name in stored_df.columns if name != join_key]
    stored_row = F.col("_stored")
    changed_columns = F.array_join(
        true_condition_names(
            {name: ~F.col(name).eqNullSafe(stored_row[name]) for name in value_columns}
        ),
        ",",
    )
    outcome = (
        F.when(stored_row.isNull(), "new")
        .when(F.col("changed_columns") == "", "same")
        .otherwise("changed")
    )
    return (
        incoming_df.join(
            stored_df.select(join_key, F.struct(*value_columns).alias("_stored")),
            join_key,
            "left",
        )
        .withColumn("changed_columns", F.when(stored_row.isNotNull(), changed_columns))
        .select(*incoming_df.columns, outcome.alias("outcome"), "changed_columns")
    )
