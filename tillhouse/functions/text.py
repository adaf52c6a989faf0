"""String expressions for null markers, times of day and EAN-13 barcodes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that source systems use for missing values. Matching is case- and whitespace-sensitive.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "<NA>",
    "#N/A",
)
NULL_MARKERS_SQL = "(" + ", ".join(f"'{marker}'" for marker in NULL_MARKERS) + ")"

CLOCK_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"
EAN13_PATTERN = r"\A[0-9]{13}\z"


def quoted(column: str) -> str:
    """Quote a column name with backticks for use in a SQL expression."""
    return "`" + column.replace("`", "``") + "`"


def is_null_spelling(text: Column) -> Column:
    return text.isin(*NULL_MARKERS)


def null_if_missing(text: Column) -> Column:
    return F.when(~is_null_spelling(text), text)


def is_clock_time(text: Column) -> Column:
    """Check for a strict HH:MM time from 00:00 to 23:59. Null input returns null."""
    return text.rlike(CLOCK_TIME_PATTERN)


def hour_of_day(text: Column) -> Column:
    """Extract the hour from an HH:MM string, or return null if it is invalid."""
    return F.when(is_clock_time(text), text.substr(1, 2).cast("int"))


def ean13_check_digit(column: str) -> Column:
    """Compute the EAN-13 check digit of a string column that starts with 12 digits, alternating weights 1 and 3."""
    terms = [
        f"{3 if pos % 2 == 0 else 1} * (ascii(substr({quoted(column)}, {pos}, 1)) - 48)"
        for pos in range(1, 13)
    ]
    return F.expr(f"pmod(-({' + '.join(terms)}), 10)")


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order. Null conditions count as false."""
    flags = [
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return F.array_remove(F.array(*flags).cast("array<string>"), "")
