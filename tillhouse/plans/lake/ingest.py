"""Ingestion of landed CSV lines into the bronze and silver zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model import SALES, get_table
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.lake import WriteDistribution, Lake
from tillhouse.sources.landing import (
    Delivery,
    expected_column_count,
    read_landing_lines,
)


def bronze_ingest(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Ingest landed data lines into bronze, untyped and with source metadata, partitioned by target table.

    Corrupt lines are flagged and kept so they can be repaired and replayed. Lines that are
    already in bronze are skipped.
    """
    records_df = read_landing_lines(Dataset(spark, data_dir)).select(
        "file_id",
        "line_no",
        "target_table",
        "file_name",
        "received_at",
        "line_text",
        "field_values",
        (
            F.col("field_values").isNull()
            | (F.size("field_values") != expected_column_count())
        ).alias("is_corrupt"),
        F.current_timestamp().alias("ingested_at"),
    )
    bronze_table = Lake.at(spark, lake_dir).table(
        "bronze", "landed_records", "target_table", gather=WriteDistribution.NOT
    )
    return bronze_table.append_new(records_df, ["file_id", "line_no"]).drop(
        "ingested_at"
    )


def silver_sales_from_csv(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Parse landed sales lines into a typed silver table with one row per sale, and quarantine malformed lines."""
    return silver_table_from_csv(spark, data_dir, table=SALES.name, lake_dir=lake_dir)


def silver_table_from_csv(
    spark: SparkSession, data_dir: str, *, table: str, lake_dir: str | None = None
) -> DataFrame:
    """Parse a table's landed lines into a typed silver table, keeping the latest delivered line per ID.

    `versions` counts the well-formed lines per ID, so silver and quarantine together account for every line.
    """
    lake = Lake.at(spark, lake_dir)
    delivery = Delivery.of(Dataset(spark, data_dir), get_table(table)).stored()
    lake.table("quarantine", f"delivered_{table}").replace(delivery.rejected())
    latest_df = delivery.latest(F.count("*").alias("versions"))
    return lake.table("silver", f"delivered_{table}").replace(
        latest_df.drop("received_at")
    )
