"""Helpers for building small test datasets and comparing job results with their reference SQL definitions."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.definitions import definition, with_shared_ctes
from tillhouse.model import LANDING_FILES, LANDING_LINES, TABLES, Table

ALL_TABLES = (*TABLES, LANDING_FILES, LANDING_LINES)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}
# Default values, by type, for required columns that a test row omits.
_DEFAULTS = {
    "bigint": 1,
    "int": 1,
    "string": "",
    "date": "2024-01-01",
    "timestamp_ntz": "2020-01-01 00:00:00",
    "decimal(18,2)": 100,
    "decimal(5,2)": 0,
}
_STOCK_DEFAULTS = {"reserved": 0, "in_transit": 0}


def get_dataset_path(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def build_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table, filling omitted values with IDs from 1, defaults (required and stock columns) or null."""
    records = []
    for row_number, row in enumerate(rows, 1):
        assert set(row) <= set(
            table.columns
        ), f"{table.name} lacks {set(row) - set(table.columns)}"
        defaults = {name: _DEFAULTS[table.columns[name]] for name in table.required}
        record = {**defaults, **_STOCK_DEFAULTS, table.id: row_number, **row}
        records.append(
            {
                name: _cast_value(record.get(name), dtype)
                for name, dtype in table.columns.items()
            }
        )
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}),
    )


def append_table_file(data_dir: Path | str, table: Table, rows: pa.Table) -> None:
    """Append a Parquet part file to a table in the dataset."""
    table_dir = Path(data_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden path and rename, so a running stream never reads a partial file.
    temp_path = table_dir / "_arriving"
    pq.write_table(rows, temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet")


def write_dataset(data_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write a dataset from rows keyed by table name and return its path. Omitted tables are written empty."""
    assert set(rows) <= {table.name for table in ALL_TABLES}
    for table in ALL_TABLES:
        append_table_file(
            data_dir, table, build_arrow_table(table, rows.get(table.name, ()))
        )
    return str(data_dir)


def build_landing_tables(*files: tuple[str, Sequence[str]]) -> dict[str, list[dict]]:
    """Build rows for both landing tables from (target table, data lines) pairs, with files received a day apart."""
    file_rows = []
    line_rows = []
    for file_id, (target_table, data_lines) in enumerate(files, 1):
        metadata = {
            "target_table": target_table,
            "file_name": f"{file_id}.csv",
            "expected_rows": len(data_lines),
        }
        file_rows.append(
            {"file_id": file_id, "received_at": datetime(2025, 1, file_id), **metadata}
        )
        for line_no, text in enumerate(["header", *data_lines], 1):
            line_rows.append(
                {"file_id": file_id, "line_no": line_no, "line_text": text}
            )
    return {LANDING_FILES.name: file_rows, LANDING_LINES.name: line_rows}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    # Parquet min/max statistics exclude NaN, so DuckDB can wrongly infer that a column has no NaNs.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for table in ALL_TABLES:
        path = Path(data_dir) / f"{table.name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
    return connection


def run_reference_query(query: str, data_dir: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may use the definitions' shared CTEs."""
    return connect_duckdb(data_dir).sql(with_shared_ctes(query)).fetchall()


def assert_matches_definition(result: DataFrame, job: str, data_dir: str) -> None:
    assert_matches_sql(result, definition(job), data_dir)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query, ignoring row order."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_iter_rows(actual), _iter_rows(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict from `key` to the column value, or to a tuple for multiple columns. Keys must be unique."""
    rows = df.select(key, *columns).collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def values(df: DataFrame, column: str | Column) -> list:
    return [row[0] for row in df.select(column).collect()]


def assert_proportion_close(count: int, total: int, probability: float) -> None:
    """Assert that `count` is within five standard deviations of the binomial mean."""
    assert abs(count - total * probability) <= 5 * math.sqrt(
        total * probability * (1 - probability)
    )


def largest_partition_share(rows: DataFrame) -> float:
    partition_sizes = Counter(
        row[-1]
        for row in rows.withColumn("_partition", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Return the modification time, in nanoseconds, of each data file under a directory."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _cast_value(value: object, dtype: str) -> object:
    if value is not None and dtype.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and dtype != "string":
        return (date if dtype == "date" else datetime).fromisoformat(value)
    return value


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    type_names = [
        f"{dtype.value_type}[]" if pa.types.is_list(dtype) else str(dtype)
        for dtype in table.schema.types
    ]
    return list(zip(table.schema.names, type_names))


def _iter_rows(table: pa.Table) -> Iterable[tuple]:
    return zip(*[column.to_pylist() for column in table.columns])


def _sort_key(row: tuple) -> tuple[str, str]:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), " ".join(
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
