"""Distribution drift detection between landed data and stored tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.csv_fields import cast_fields
from tillhouse.functions.measures import safe_divide, sum_columns
from tillhouse.functions.text import null_if_missing
from tillhouse.model import TABLES, Table
from tillhouse.operators.frames import explode_records, union_all, fill_nulls_with_zero
from tillhouse.operators.ordered import with_sliced_window_columns, running_sum, total
from tillhouse.session import create_report_df
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.folders import materialize
from tillhouse.sources.landing import read_landing_lines, with_defect

# Ids and dates are expected to drift over time.
EXCLUDED_TYPES = ("bigint", "date", "timestamp_ntz")

_COLUMN_KEYS = ["table_name", "column_name"]
_VALUE_COLUMNS = ["exact", "real", "text"]
_COUNT_COLUMNS = ["stored_count", "landed_count"]


def landed_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between landed and stored data for each numeric and categorical column, from 0 to 1.

    This catches wrong units and renamed categories, which row count checks miss. Numeric columns use the
    Kolmogorov-Smirnov statistic (largest CDF difference) and text columns the total variation distance (half the
    sum of absolute differences in proportions). Both are exact. Missing values and malformed lines are skipped.
    """
    data = Dataset(spark, data_dir)
    well_formed = with_defect(read_landing_lines(data)).where("defect IS NULL")
    lines = materialize(
        well_formed.select("target_table", "field_values"), ["target_table"]
    )
    unpivoted_dfs = []
    for table in TABLES:
        landed = lines.where(F.col("target_table") == table.name).withColumns(
            cast_fields("field_values", table)
        )
        unpivoted_dfs += [
            _unpivot_values(data.raw(table), table, "stored_count"),
            _unpivot_values(landed, table, "landed_count"),
        ]
    values = union_all(unpivoted_dfs).dropna(how="all", subset=_VALUE_COLUMNS)
    counts = materialize(
        values.groupBy(*_COLUMN_KEYS, *_VALUE_COLUMNS).agg(
            *sum_columns(*_COUNT_COLUMNS)
        )
    )

    cumulative_counts = {f"{name}_so_far": running_sum(name) for name in _COUNT_COLUMNS}
    total_counts = {f"{name}_in_all": total(name) for name in _COUNT_COLUMNS}

    def abs_share_diff(suffix: str) -> Column:
        stored_share, landed_share = (
            safe_divide(name + suffix, f"{name}_in_all") for name in _COUNT_COLUMNS
        )
        return F.abs(stored_share - landed_share)

    distance = F.when(
        F.count("text") > 0, F.round(F.sum(abs_share_diff("")) / 2, 12)
    ).otherwise(F.max(abs_share_diff("_so_far")))
    drift = with_sliced_window_columns(
        counts, _COLUMN_KEYS, _VALUE_COLUMNS, **cumulative_counts, **total_counts
    ).groupBy(*_COLUMN_KEYS)
    drift = drift.agg(*sum_columns(*_COUNT_COLUMNS), distance.alias("distance"))
    columns = [
        (table.name, column)
        for table in TABLES
        for column in _get_comparable_columns(table)
    ]
    all_columns_df = create_report_df(
        spark, columns, "table_name string, column_name string"
    )
    return fill_nulls_with_zero(
        all_columns_df.join(drift, _COLUMN_KEYS, "left"), *_COUNT_COLUMNS
    )


def _get_comparable_columns(table: Table) -> Mapping[str, str]:
    return {
        column: dtype
        for column, dtype in table.columns.items()
        if dtype not in EXCLUDED_TYPES
    }


def _unpivot_values(df: DataFrame, table: Table, count_column: str) -> DataFrame:
    """Unpivot the comparable columns, storing each value in the value column that holds its type losslessly."""

    def build_value_field(column: str, dtype: str) -> dict[str, Column]:
        if dtype == "string":
            return {"text": null_if_missing(F.col(column))}
        if dtype == "double":
            return {"real": F.when(~F.isnan(column), F.col(column))}
        return {"exact": F.col(column).cast("decimal(18,2)")}

    null_fields = {
        name: F.lit(None).cast(dtype)
        for name, dtype in zip(_VALUE_COLUMNS, ("decimal(18,2)", "double", "string"))
    }
    records = [
        {"column_name": column, **null_fields, **build_value_field(column, dtype)}
        for column, dtype in _get_comparable_columns(table).items()
    ]
    return df.select(
        F.lit(table.name).alias("table_name"),
        explode_records(records),
        F.lit(1).alias(count_column),
    )
