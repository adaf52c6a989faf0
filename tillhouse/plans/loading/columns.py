"""Column preparation for database loads: null normalization, SQL type inference and DDL generation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import sql_types
from tillhouse.functions.text import is_null_spelling, null_if_missing
from tillhouse.model import ARTICLES, TABLES
from tillhouse.operators.frames import union_all
from tillhouse.session import create_report_df
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.landing import expected_column_count, read_landing_lines

DIGITS = "0123456789"
# Any integer with up to this many digits fits in a BIGINT.
BIGINT_DIGITS = 18
# Any number with up to this many digits fits in a double without losing precision.
DOUBLE_DIGITS = 15

# Inferred types of a CSV value, ordered from narrowest to widest.
_INTEGER, _NUMBER, _TEXT = range(3)


def normalize_null_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null placeholder strings and NaN with nulls in the article catalogue.

    A database would store `NA` as text and may reject NaN. Matching is exact, so `na` is left unchanged.
    """
    return normalize_nulls(Dataset(spark, data_dir).raw(ARTICLES))


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace null placeholder strings and floating-point NaN with nulls, counting them per row in `cells_nulled`."""
    checks_by_dtype = {"string": is_null_spelling, "double": F.isnan, "float": F.isnan}
    missing_conditions = {
        name: checks_by_dtype[dtype](df[name])
        for name, dtype in df.dtypes
        if dtype in checks_by_dtype
    }
    nulled_count = sum(
        (
            F.when(is_missing, 1).otherwise(0)
            for is_missing in missing_conditions.values()
        ),
        F.lit(0),
    )
    cleaned_columns = {
        name: F.when(~is_missing, df[name])
        for name, is_missing in missing_conditions.items()
    }
    return df.withColumns({**cleaned_columns, "cells_nulled": nulled_count})


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a SQL type for every column of the landed CSV files, using all of its values.

    Inference is based on value format: integer columns with nulls become FLOAT, dates stay text, and a single
    nonconforming value widens the column's type. The loader is stricter; see `infer_lossless_sql_type`.
    """
    columns = [
        (table.name, ordinal, name)
        for table in TABLES
        for ordinal, name in enumerate(table.columns, 1)
    ]
    column_names_df = create_report_df(
        spark, columns, "table_name string, ordinal int, column_name string"
    )
    sql_type = (
        F.when(
            F.expr(f"widest_kind = {_INTEGER} AND null_count = 0"), sql_types.INTEGER
        )
        .when(F.expr(f"widest_kind IS DISTINCT FROM {_TEXT}"), sql_types.FLOAT)
        .otherwise(sql_types.text_sql_type(F.col("max_length")))
    )
    parsed_df = read_landing_lines(Dataset(spark, data_dir)).where(
        "field_values IS NOT NULL"
    )
    profile_df = profile_fields(parsed_df, expected_column_count())
    return profile_df.join(column_names_df, ["table_name", "ordinal"]).select(
        "table_name",
        "column_name",
        "ordinal",
        "null_count",
        "max_length",
        sql_type.alias("sql_type"),
    )


def profile_fields(
    lines_df: DataFrame, column_count: Column, *extra_aggs: Column
) -> DataFrame:
    """Profile the first `column_count` entries of `field_values` by `table_name` and `ordinal` in a single pass."""
    fields, value, unsigned, digit_count, suffix = map(
        F.col, ("field_values", "value", "unsigned", "digits", "rest")
    )
    null_padding = F.array_repeat(F.lit(None).cast("string"), column_count)
    resized_fields = F.when(F.size(fields) == column_count, fields).otherwise(
        F.coalesce(
            F.slice(F.concat(fields, null_padding), 1, column_count), null_padding
        )
    )
    # Split each value into a sign, leading digits and a suffix. Trimming is much faster than using a regex.
    is_integer = (digit_count > 0) & (suffix == "")
    is_decimal = (
        (digit_count > 0)
        & suffix.startswith(".")
        & (suffix != ".")
        & (F.rtrim(suffix, F.lit(DIGITS)) == ".")
    )
    within_digit_limit = digit_count <= BIGINT_DIGITS
    value_type = (
        F.when(is_integer & within_digit_limit, _INTEGER)
        .when(is_integer | is_decimal, _NUMBER)
        .otherwise(_TEXT)
    )
    is_bigint = is_integer & (within_digit_limit | value.try_cast("bigint").isNotNull())
    return (
        lines_df.select("*", F.posexplode(resized_fields).alias("field_no", "field"))
        .withColumns(
            {"ordinal": F.col("field_no") + 1, "value": null_if_missing(F.col("field"))}
        )
        .withColumn(
            "unsigned", F.expr("IF(startswith(value, '-'), substr(value, 2), value)")
        )
        .withColumn("rest", F.ltrim(unsigned, F.lit(DIGITS)))
        .withColumn("digits", F.octet_length(unsigned) - F.octet_length(suffix))
        .groupBy(F.col("target_table").alias("table_name"), "ordinal")
        .agg(
            F.count_if(value.isNull()).alias("null_count"),
            F.max(F.length(value)).alias("max_length"),
            F.max(F.when(value.isNotNull(), value_type)).alias("widest_kind"),
            F.bool_or(unsigned.startswith("0") & (digit_count > 1)).alias(
                "has_leading_zero"
            ),
            F.bool_and(F.coalesce(is_bigint, F.lit(False))).alias("is_all_bigint"),
            *extra_aggs,
        )
    )


def infer_sql_type() -> Column:
    """Infer a profiled column's SQL type from the format of its values. Integer columns with nulls become FLOAT."""
    return (
        F.when(F.col("is_all_bigint"), sql_types.INTEGER)
        .when(F.expr(f"widest_kind IS DISTINCT FROM {_TEXT}"), sql_types.FLOAT)
        .otherwise(sql_types.text_sql_type(F.col("max_length")))
    )


def infer_lossless_sql_type() -> Column:
    """Infer a lossless SQL type for a profiled column, preserving leading zeros in barcodes and precision in IDs."""
    fits_double = f"widest_kind = {_NUMBER} AND max_length <= {DOUBLE_DIGITS}"
    return (
        F.when(
            F.expr(f"widest_kind = {_INTEGER} AND NOT has_leading_zero"),
            sql_types.INTEGER,
        )
        .when(F.expr(f"{fits_double} AND NOT has_leading_zero"), sql_types.FLOAT)
        .otherwise(sql_types.text_sql_type(F.col("max_length")))
    )


def create_table_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a CREATE TABLE statement for each table, sizing its text columns from the data.

    Text columns are sized to fit twice their longest value. Columns are nullable and there are no key constraints,
    so invalid rows can be loaded and validated afterwards.
    """
    dataset = Dataset(spark, data_dir)
    return union_all(
        create_table_statement(dataset.raw(table), table.name) for table in TABLES
    )


def create_table_statement(df: DataFrame, table_name: str) -> DataFrame:
    """Return a single-row DataFrame with the `ddl` for `df`. Only text columns are scanned, in a single pass."""
    column_types = sql_types.sized_types(df.schema)
    template = sql_types.create_table(
        table_name.replace("%", "%%"),
        {column.replace("%", "%%"): "%s" for column in column_types},
    )
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(len(column_types)).alias("column_count"),
        F.format_string(template, *column_types.values()).alias("ddl"),
    )
