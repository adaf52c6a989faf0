"""Export tables to CSV and Parquet and read them back losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from tillhouse.errors import InvalidOptionError

FORMATS = ("csv", "parquet")

# Multiline CSV files aren't splittable and are each read by a single task, so cap their size.
CSV_ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The reader maps unquoted empty fields to this null sentinel, which starts with two Unicode noncharacters.
# With the default `nullValue`, quoted empty strings would also be read as null.
_NULL_MARKER = "\uffff\ufffe<null>"


def validate_formats(formats: Sequence[str]) -> None:
    """Raise before anything is written if `formats` is empty or contains duplicate or unsupported formats."""
    if not formats or len(set(formats) & set(FORMATS)) != len(formats):
        raise InvalidOptionError(
            f"Choose one or more formats from {', '.join(FORMATS)}, each once."
        )


def get_export_path(export_dir: str, table_name: str, file_format: str) -> str:
    return f"{export_dir}/{table_name}.{file_format}"


def write_export(
    df: DataFrame, export_dir: str, table_name: str, file_format: str
) -> None:
    """Write `df` to `<export_dir>/<table_name>.<file_format>`, overwriting any previous export."""
    path = get_export_path(export_dir, table_name, file_format)
    if file_format == "parquet":
        df.write.parquet(path, mode="overwrite")
        return
    # Cast timestamps to strings so that fractional seconds are written only when nonzero.
    timestamp_cols = {
        name: df[name].cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    writer = df.withColumns(timestamp_cols).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE
    )
    writer.csv(path, mode="overwrite", lineSep="\n")


def read_export(
    spark: SparkSession,
    export_dir: str,
    table_name: str,
    file_format: str,
    schema: StructType | str,
) -> DataFrame:
    """Read an export with the given schema. Values that don't match it raise an error instead of becoming null."""
    reader = (
        csv_reader(spark).options(lineSep="\n", mode="FAILFAST")
        if file_format == "csv"
        else spark.read
    )
    return (
        reader.format(file_format)
        .schema(schema)
        .load(get_export_path(export_dir, table_name, file_format))
    )


def csv_reader(spark: SparkSession, multiline: bool = True) -> DataFrameReader:
    """Return a reader for CSV with a header and doubled quotes. Files are splittable only if `multiline` is false."""
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, nullValue=_NULL_MARKER
    )
