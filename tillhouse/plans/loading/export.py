"""Export the model tables to files and read them back to check completeness."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import JobFailedError
from tillhouse.model import TABLES, Table
from tillhouse.operators.frames import union_all
from tillhouse.operators.ids import compute_id_stats
from tillhouse.operators.profile import count_characters, count_nulls
from tillhouse.session import run_concurrently, create_report_df
from tillhouse.sources import files, folders
from tillhouse.sources.dataset import Dataset


def export_csv_and_parquet(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    formats: Sequence[str] = files.FORMATS
) -> DataFrame:
    """Export every table in each format, overwriting previous exports, and return round-trip metrics.

    Row, id, character and null counts expose corruption such as split rows or trimmed values.
    """
    dataset = Dataset(spark, data_dir)
    export_dir = output_dir or folders.new_scratch_path(spark, "export")
    if "parquet" in formats and folders.is_same(spark, export_dir, data_dir):
        raise JobFailedError(
            "The Parquet export would replace the tables it reads; choose another output folder."
        )
    files.validate_formats(formats)
    exports = list(product(TABLES, formats))

    def export_and_measure(export_no: int) -> DataFrame:
        table, file_format = exports[export_no]
        files.write_export(dataset.raw(table), export_dir, table.name, file_format)
        return _compute_row_metrics(
            files.read_export(spark, export_dir, table.name, file_format, table.schema),
            table,
            export_no,
        )

    row_metrics_df = union_all(
        run_concurrently(spark, export_and_measure, range(len(exports)))
    )
    stats_df = compute_id_stats(
        row_metrics_df, "id", by=["export_no"], added=["text_chars", "null_values"]
    )
    exports_df = create_report_df(
        spark,
        [
            (export_no, table.name, file_format, len(table.columns))
            for export_no, (table, file_format) in enumerate(exports)
        ],
        "export_no int, table_name string, file_format string, column_count int",
    )
    report_df = exports_df.join(stats_df, "export_no", "left").fillna(0)
    return report_df.select(
        "table_name",
        "file_format",
        "row_count",
        "distinct_ids",
        "column_count",
        "text_chars",
        "null_values",
    )


def _compute_row_metrics(df: DataFrame, table: Table, export_no: int) -> DataFrame:
    return df.select(
        F.lit(export_no).alias("export_no"),
        F.col(table.id).alias("id"),
        count_characters(table.text_columns).alias("text_chars"),
        count_nulls(
            name for name in table.columns if name not in table.text_columns
        ).alias("null_values"),
    )
