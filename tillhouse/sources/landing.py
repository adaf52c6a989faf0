"""Parsing and validation of the landing zone: the CSV files registered for the seven tables, and their raw lines."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv_fields import (
    first_validation_error,
    split_fields,
    cast_fields,
)
from tillhouse.model import LANDING_FILES, LANDING_LINES, TABLES, Table
from tillhouse.operators.dedupe import get_latest_per_key
from tillhouse.operators.frames import with_columns_no_pushdown
from tillhouse.operators.joins import lookup
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.folders import materialize

# When two lines describe the same record, the later one in this order supersedes the earlier.
DELIVERY_ORDER = ("received_at", "file_id", "line_no")


def is_data_line() -> Column:
    """Return a predicate that excludes header and blank lines."""
    return F.expr("line_no > 1 AND line_text != ''")


def expected_column_count() -> Column:
    """Return the number of columns in a line's target table."""
    when_clauses = " ".join(
        f"WHEN '{table.name}' THEN {len(table.columns)}" for table in TABLES
    )
    return F.expr(f"CASE target_table {when_clauses} END")


def split_lines(
    lines: DataFrame, files: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Join the data lines for `tables` to their file metadata and split each line into `field_values`."""
    target_files = files.where(
        F.col("target_table").isin([table.name for table in tables])
    )
    joined_df = lookup(
        lines.where(is_data_line()),
        target_files,
        "file_id",
        spread_by="line_no",
        how="inner",
        like=lines,
    )
    return with_columns_no_pushdown(
        joined_df, {"field_values": split_fields(F.col("line_text"))}
    )


def read_landing_lines(dataset: Dataset, tables: Sequence[Table] = TABLES) -> DataFrame:
    return split_lines(dataset.raw(LANDING_LINES), dataset.raw(LANDING_FILES), tables)


def with_defect(lines: DataFrame) -> DataFrame:
    """Add a `defect` column with each split line's first validation error, or null if the line is valid."""
    error_exprs = [
        F.when(
            F.col("target_table") == table.name,
            first_validation_error("field_values", table),
        )
        for table in TABLES
    ]
    return lines.withColumn("defect", F.coalesce(*error_exprs))


@dataclass(frozen=True)
class Delivery:
    """Parsed landing lines for one table: typed values for valid lines, raw text and the error for invalid ones."""

    table: Table
    lines: DataFrame

    @classmethod
    def of(cls, dataset: Dataset, table: Table) -> "Delivery":
        typed_df = with_columns_no_pushdown(
            read_landing_lines(dataset, [table]), cast_fields("field_values", table)
        )
        validated_df = typed_df.withColumn(
            "defect", first_validation_error("field_values", table, is_typed=True)
        )
        diagnostic_exprs = [
            f"IF(defect IS NULL, NULL, {name}) AS {name}"
            for name in ("file_name", "line_text")
        ]
        return cls(
            table,
            validated_df.selectExpr(
                *table.columns, *DELIVERY_ORDER, *diagnostic_exprs, "defect"
            ),
        )

    def stored(self) -> "Delivery":
        """Return a materialized copy, so that a job that reads it several times parses it only once."""
        return Delivery(self.table, materialize(self.lines))

    def rows(self) -> DataFrame:
        """Return the valid rows, with the table's columns followed by the `DELIVERY_ORDER` columns."""
        return self.lines.where("defect IS NULL").select(
            *self.table.columns, *DELIVERY_ORDER
        )

    def latest(self, *extra_aggs: Column) -> DataFrame:
        """Return the most recently delivered valid row for each id, followed by the aggregates in `extra_aggs`."""
        return get_latest_per_key(
            self.rows(), [self.table.id], DELIVERY_ORDER, *extra_aggs
        )

    def rejected(self) -> DataFrame:
        """Return the invalid lines with their source metadata, raw text and rejection reason."""
        return self.lines.where("defect IS NOT NULL").selectExpr(
            "file_id",
            "line_no",
            "file_name",
            "received_at",
            "line_text",
            "defect AS reason",
        )
