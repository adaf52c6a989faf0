"""Streaming ingestion of CSV lines from the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_columns
from tillhouse.model import LANDING_FILES, LANDING_LINES
from tillhouse.session import CODEGEN_METHOD_LIMIT
from tillhouse.sources.commits import AppendTable, KeyedTable
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.lake import Lake
from tillhouse.sources.landing import split_lines, with_defect
from tillhouse.streaming.runner import MAX_FILES_PER_TRIGGER, run_stream


def stream_landing_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
    every_seconds: int | None = None,
) -> DataFrame:
    """Append landing lines to bronze exactly once, with any validation error, and track data quality per file.

    A file must be registered before its lines arrive; lines from unregistered files are ignored. A file is
    complete once its data line count reaches the row count declared by its sender.
    """
    dataset = Dataset(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    schema = f"{LANDING_FILES.schema}, line_no bigint, line_text string, defect string"
    bronze_table = AppendTable(spark, lake.path("bronze", "landed_lines"), schema)
    quality_table = file_quality_table(lake)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Validating all seven tables generates a large method. The setting affects only the stream's cloned session.
        batch.sparkSession.conf.set(*CODEGEN_METHOD_LIMIT)
        committed_lines = bronze_table.commit(
            with_defect(split_lines(batch, dataset.raw(LANDING_FILES))), batch_id
        )
        quality_table.commit(_count_lines(committed_lines), batch_id)

    run_stream(
        dataset.stream(LANDING_LINES, max_files),
        process_batch,
        bronze_table,
        every_seconds,
    )
    line_counts = _count_lines(bronze_table.read())
    return line_counts.withColumn(
        "is_complete", F.expr("data_lines >= expected_rows")
    ).drop("expected_rows")


def file_quality_table(lake: Lake) -> KeyedTable:
    """Return the table of running counts per file, which monitoring can read without scanning bronze."""
    schema = (
        "file_id bigint, target_table string, expected_rows bigint, "
        "data_lines bigint, bad_lines bigint, last_line_no bigint"
    )
    return KeyedTable(
        lake.spark,
        lake.path("audit", "file_quality"),
        schema,
        keys=["file_id"],
        combine=_sum_counts_by_file,
    )


def _count_lines(lines: DataFrame) -> DataFrame:
    metric_exprs = [
        "1 AS data_lines",
        "int(defect IS NOT NULL) AS bad_lines",
        "line_no AS last_line_no",
    ]
    return _sum_counts_by_file(lines.selectExpr("*", *metric_exprs))


def _sum_counts_by_file(counts: DataFrame) -> DataFrame:
    by_file = counts.groupBy("file_id", "target_table", "expected_rows")
    return by_file.agg(
        *sum_columns("data_lines", "bad_lines"),
        F.max("last_line_no").alias("last_line_no"),
    )
