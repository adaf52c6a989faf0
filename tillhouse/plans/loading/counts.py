"""Row count and checksum validation, so that downstream jobs only run on completely loaded tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import model
from tillhouse.functions.measures import within_tolerance
from tillhouse.operators.anomalies import get_duplicate_count
from tillhouse.operators.frames import union_all
from tillhouse.operators.profile import count_table_rows
from tillhouse.session import create_report_df
from tillhouse.sources import files
from tillhouse.sources.database import Database
from tillhouse.sources.dataset import Dataset

COUNTS_SCHEMA = "table_name string, row_count bigint"


def verify_table_counts(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    expected: Mapping[str, int] | None = None,
    tolerance: float = 0.0,
) -> DataFrame:
    """Compare each table's row count with its expected count, requiring an exact match by default.

    Tables are read from `data_dir` if given, otherwise from the configured database. Tables missing from
    `expected` default to the row counts of the standard synthetic dataset.
    """
    counts_df = (
        _count_dataset_rows(Dataset(spark, data_dir))
        if data_dir
        else _count_database_rows(Database.required(spark))
    )
    return reconcile_counts(
        counts_df, {**get_expected_row_counts(), **(expected or {})}, tolerance
    )


def verify_copy(
    spark: SparkSession, data_dir: str, *, copy_dir: str, copy_format: str = "parquet"
) -> DataFrame:
    """Reconcile each table with its copy by row count and checksum, per month if it has a date column.

    Row counts alone miss changed values, or a missing row offset by a duplicate. Summing row hashes
    detects both regardless of row order, and only the partial sums are shuffled.
    """
    files.validate_formats([copy_format])
    dataset = Dataset(spark, data_dir)

    def hash_rows(df: DataFrame, table: model.Table, sign: int) -> DataFrame:
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in table.columns)
        return df.selectExpr(
            f"'{table.name}' AS table_name",
            f"trunc({table.date_column or 'date(NULL)'}, 'month') AS month_start",
            f"{sign} AS sign",
            f"xxhash64({hash_inputs}) AS hash",
        )

    source_dfs = [hash_rows(dataset.raw(table), table, 1) for table in model.TABLES]
    copy_dfs = [
        hash_rows(
            files.read_export(spark, copy_dir, table.name, copy_format, table.schema),
            table,
            -1,
        )
        for table in model.TABLES
    ]
    return (
        union_all(source_dfs + copy_dfs)
        .groupBy("table_name", "month_start")
        .agg(
            F.expr("count_if(sign > 0) AS source_rows"),
            F.expr("count_if(sign < 0) AS copy_rows"),
            F.expr(
                "IF(sum(sign) = 0 AND sum(sign * CAST(hash AS DECIMAL(19))) = 0, 'OK', 'ERROR') AS status"
            ),
        )
    )


def reconcile_counts(
    counts_df: DataFrame, expected: Mapping[str, int], tolerance: float
) -> DataFrame:
    """Return one row per expected table with its `status`. A missing table is an error with a null `row_count`."""
    expected_df = create_report_df(
        counts_df.sparkSession,
        expected.items(),
        "table_name string, expected_rows bigint",
    )
    status = F.when(
        within_tolerance("row_count", "expected_rows", tolerance), "OK"
    ).otherwise("ERROR")
    return expected_df.join(counts_df, "table_name", "left").select(
        "table_name", "row_count", "expected_rows", status.alias("status")
    )


def get_expected_row_counts() -> dict[str, int]:
    """Return each table's row count in the standard dataset, including injected duplicates."""
    dirty_table_names = {table.name for table in model.DIRTY_TABLES}
    return {
        name: row_count
        + (
            get_duplicate_count(row_count, model.DUPLICATE_RATE)
            if name in dirty_table_names
            else 0
        )
        for name, row_count in model.DEFAULT_ROW_COUNTS.items()
    }


def _count_dataset_rows(dataset: Dataset) -> DataFrame:
    existing_tables = {
        table.name: dataset.raw(table) for table in model.TABLES if dataset.has(table)
    }
    return (
        count_table_rows(existing_tables)
        if existing_tables
        else create_report_df(dataset.spark, [], COUNTS_SCHEMA)
    )


def _count_database_rows(database: Database) -> DataFrame:
    counts = [
        (name, database.count(name))
        for name in model.TABLES_BY_NAME
        if database.exists(name)
    ]
    return create_report_df(database.spark, counts, COUNTS_SCHEMA)
