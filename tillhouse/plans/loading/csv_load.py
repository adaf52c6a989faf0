"""Load CSV files into relational tables by full refresh."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.errors import JobFailedError
from tillhouse.functions import sql_types
from tillhouse.functions.measures import zero_if_null, within_tolerance
from tillhouse.functions.text import null_if_missing, quoted
from tillhouse.model import (
    LANDING_FILES,
    DEFAULT_ROW_COUNTS,
    TABLES,
    TABLES_BY_NAME,
    Table,
    get_table,
)
from tillhouse.operators.frames import explode_records, union_all
from tillhouse.plans.loading.columns import (
    infer_sql_type,
    infer_lossless_sql_type,
    profile_fields,
)
from tillhouse.session import create_report_df
from tillhouse.sources import files, folders
from tillhouse.sources.audit import DONE, FAILED, SKIPPED, AuditLog, StepRecord, attempt
from tillhouse.sources.csv_records import read_csv_table
from tillhouse.sources.database import insert_batch_rows
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.lake import Lake
from tillhouse.sources.landing import expected_column_count, read_landing_lines
from tillhouse.sources.stores import TableStore, get_target_store

COUNT_TOLERANCE = 0.01

_LOAD_STATES = {DONE: "loaded", FAILED: "failed", SKIPPED: "skipped"}


@dataclass(frozen=True)
class TextTable:
    """Parsed CSV `records` with string `field_values`. `profile` has one row per column, or none without records."""

    columns: Sequence[str]
    records: DataFrame
    profile: Sequence[Row]

    @property
    def types(self) -> dict[str, str]:
        default_types = dict.fromkeys(
            self.columns, f"NVARCHAR({sql_types.UNKNOWN_TEXT_WIDTH})"
        )
        return default_types | dict(
            zip(self.columns, (column.sql_type for column in self.profile))
        )

    def load_into(self, target: TableStore, table_name: str) -> int:
        """Overwrite the target table with the records cast to their inferred types, and return its row count."""
        record_count, malformed_count = (
            (self.profile[0].lines, self.profile[0].damaged) if self.profile else (0, 0)
        )
        if malformed_count:
            raise JobFailedError(
                f"{malformed_count} of its {record_count} records are unreadable or have too many fields."
            )
        typed_columns = [
            null_if_missing(F.get("field_values", index))
            .cast(sql_types.spark_type(sql_type))
            .alias(column)
            for index, (column, sql_type) in enumerate(self.types.items())
        ]
        target.replace(
            table_name,
            self.records.select(*typed_columns),
            record_count,
            insert_batch_rows(table_name),
            self.types,
        )
        return target.count(table_name)


def load_csv_to_database(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    tolerance: float = COUNT_TOLERANCE,
) -> DataFrame:
    """Load the landing CSV files into their target tables, continuing on failure, and verify row counts.

    The target is the configured database, falling back to the lake's `warehouse` zone. A table with no file in the
    landing manifest is skipped. If a line is unparseable or has extra fields, the table fails and keeps its old rows.
    """
    dataset = Dataset(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    target = get_target_store(lake)
    manifest_df = dataset.raw(LANDING_FILES).where(
        F.col("target_table").isin(*TABLES_BY_NAME)
    )
    expected = dict(manifest_df.groupBy("target_table").sum("expected_rows").collect())
    records_df = folders.materialize(
        read_landing_lines(dataset).select("target_table", "field_values"),
        ["target_table"],
    )
    profile = _profile_records(
        records_df, expected_column_count(), infer_lossless_sql_type()
    )

    def load_table(table: Table) -> int:
        table_profile = [
            column for column in profile if column.table_name == table.name
        ]
        text_table = TextTable(
            list(table.columns),
            records_df.where(F.col("target_table") == table.name),
            table_profile,
        )
        return text_table.load_into(target, table.name)

    return load_tables(load_table, expected, AuditLog(lake), tolerance)


def load_csv_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    file_names: Mapping[str, str] | None = None,
    by_position: bool = False,
    expected: Mapping[str, int] | None = None,
    tolerance: float = COUNT_TOLERANCE,
) -> DataFrame:
    """Load the seven model tables from a folder of CSV files, such as an export, and verify row counts.

    Each table is read from `<table>.csv` unless overridden in `file_names`, and is skipped if the file is missing.
    Column names come from the header, or from the model if `by_position` is set. An unclosed quote or an extra field
    fails the table, which keeps its old rows. Row counts are compared with `expected`, falling back to
    `DEFAULT_ROW_COUNTS`.
    """
    lake = Lake.at(spark, lake_dir)
    target = get_target_store(lake)
    paths = {
        table: files.get_export_path(data_dir, table.name, "csv") for table in TABLES
    }
    paths |= {
        get_table(name): f"{data_dir}/{file}"
        for name, file in (file_names or {}).items()
    }
    available_tables = [
        table.name for table, path in paths.items() if folders.exists(spark, path)
    ]
    if not available_tables:
        raise JobFailedError(f"{data_dir} holds no CSV file for any table.")

    def load_table(table: Table) -> int:
        with folders.scratch_scope(spark):
            text_table = _read(
                spark,
                paths[table],
                infer_lossless_sql_type(),
                list(table.columns) if by_position else None,
            )
            return text_table.load_into(target, table.name)

    expected_counts = {
        name: (expected or {}).get(name, DEFAULT_ROW_COUNTS[name])
        for name in available_tables
    }
    return load_tables(load_table, expected_counts, AuditLog(lake), tolerance)


def load_csv_files(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Load every `<name>.csv` in a folder, regardless of schema, and profile each column as stored in the target.

    Column names come from the header, and sized SQL types are inferred from the values: integers with nulls become
    FLOAT, and dates remain strings. `content_sum` is the sum of a column's numeric values or string lengths. A file
    with an unclosed quote or an extra field fails the job, but only after the other files are loaded.
    """
    lake = Lake.at(spark, lake_dir)
    target = get_target_store(lake)
    audit_log = AuditLog(lake)
    table_names = [
        file.removesuffix(".csv")
        for file in folders.glob_names(spark, f"{data_dir}/*.csv")
    ]
    if not table_names:
        raise JobFailedError(f"{data_dir} holds no CSV file.")
    profiles_by_table = {}

    def load_table(name: str) -> int:
        with folders.scratch_scope(spark):
            text_table = _read(
                spark, files.get_export_path(data_dir, name, "csv"), infer_sql_type()
            )
            row_count = text_table.load_into(target, name)
        profiles_by_table[name] = _profile_stored_columns(
            target, name, text_table.types
        )
        return row_count

    dependency_order = [name for name in TABLES_BY_NAME if name in table_names]
    for name in dict.fromkeys(dependency_order + table_names):
        audit_log.record([attempt(f"load/{name}", partial(load_table, name))])
    if failed_tables := [name for name in table_names if name not in profiles_by_table]:
        raise JobFailedError(
            f"{', '.join(failed_tables)} couldn't be loaded; see the audit table."
        )
    return union_all(profiles_by_table.values())


def load_tables(
    load_table: Callable[[Table], int],
    expected: Mapping[str, int],
    audit_log: AuditLog,
    tolerance: float,
) -> DataFrame:
    """Load the tables in `expected` in dependency order, auditing each on completion, and report on all seven."""
    results = []
    for table in TABLES:
        step = StepRecord(f"load/{table.name}", SKIPPED, problem="It has no file.")
        if table.name in expected:
            step = attempt(step.step, partial(load_table, table))
        audit_log.record([step])
        results.append(
            (table.name, _LOAD_STATES[step.state], step.rows, expected.get(table.name))
        )

    schema = (
        "table_name string, load_state string, rows_loaded bigint, expected_rows bigint"
    )
    is_within_tolerance = within_tolerance("rows_loaded", "expected_rows", tolerance)
    status = F.when(is_within_tolerance, "OK").when(~is_within_tolerance, "DIFFERENCE")
    return create_report_df(audit_log.lake.spark, results, schema).withColumn(
        "count_status", status
    )


def _read(
    spark: SparkSession,
    path: str,
    sql_type: Column,
    columns: Sequence[str] | None = None,
) -> TextTable:
    header, records_df = read_csv_table(spark, path)
    columns = columns or header
    if len({column.lower() for column in columns if column}) != len(columns):
        raise JobFailedError("Its header has an empty or repeated name.")
    profile = _profile_records(
        records_df.withColumn("target_table", F.lit(path)),
        F.lit(len(columns)),
        sql_type,
    )
    return TextTable(columns, records_df, profile)


def _profile_records(
    records_df: DataFrame, column_count: Column, sql_type: Column
) -> list[Row]:
    """Return one row per table and column, sorted, with its `sql_type` and the table's `lines` and `damaged` counts."""
    # Short records can be padded with nulls, but unparseable or overlong ones can't be reliably mapped to columns.
    is_malformed = F.isnull("field_values") | (F.size("field_values") > column_count)
    count_exprs = [
        F.count("*").alias("lines"),
        F.count_if(is_malformed).alias("damaged"),
    ]
    profile_df = profile_fields(records_df, column_count, *count_exprs)
    return sorted(
        profile_df.select(
            "table_name", "ordinal", "lines", "damaged", sql_type.alias("sql_type")
        ).collect()
    )


def _profile_stored_columns(
    target: TableStore, table_name: str, column_types: Mapping[str, str]
) -> DataFrame:
    spark_types = {
        quoted(column): sql_types.spark_type(sql_type)
        for column, sql_type in column_types.items()
    }
    stored_df = target.read(
        table_name,
        StructType.fromDDL(
            ", ".join(f"{column} {dtype}" for column, dtype in spark_types.items())
        ),
    )
    content_templates = {
        "string": "length({})",
        "bigint": "CAST({} AS DECIMAL(19))",
        "double": "{}",
    }
    null_counts = [F.count_if(F.isnull(column)) for column in spark_types]
    sums = [
        F.expr(f"double(sum({content_templates[dtype].format(column)}))")
        for column, dtype in spark_types.items()
    ]
    totals_df = stored_df.agg(
        F.count("*").alias("row_count"),
        F.array(*null_counts).alias("nulls"),
        F.array(*sums).alias("sums"),
    )
    column_profiles = (
        {
            "table_name": table_name,
            "column_name": column,
            "ordinal": index + 1,
            "row_count": F.col("row_count"),
            "null_count": F.get("nulls", index),
            "sql_type": sql_type,
            "content_sum": zero_if_null(F.get("sums", index)),
        }
        for index, (column, sql_type) in enumerate(column_types.items())
    )
    return totals_df.select(explode_records(column_profiles))
