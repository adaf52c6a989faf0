"""Split raw CSV lines into fields and cast them with strict validation.

Spark's CSV reader silently repairs malformed quoting and accepts loose number and date formats, so it can't
report which lines were malformed. These expressions can, and never raise on bad input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import NULL_MARKERS_SQL
from tillhouse.model import Table

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"[^"]*+(?:""[^"]*+)*+\z'

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "decimal": r"-?[0-9]+(\.[0-9]{1,2})?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields, or return null if its quoting is malformed."""

    def unquote(token: Column) -> Column:
        inner = token.substr(F.lit(2), F.length(token) - 2)
        return F.when(
            token.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(token)

    tokens = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",", -1)).when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(tokens, unquote)
    )


def ends_in_quotes(line: Column) -> Column:
    """Check whether an otherwise valid line ends inside a quoted field, indicating a multiline record."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def cast_fields(fields_col: str, table: Table) -> dict[str, Column]:
    """Cast the array column `fields_col` to the table's columns. Missing or invalid values become null."""
    return {
        name: F.expr(_safe_cast_sql(f"get({fields_col}, {i})", dtype))
        for i, (name, dtype) in enumerate(table.columns.items())
    }


def first_validation_error(
    fields_col: str, table: Table, is_typed: bool = False
) -> Column:
    """Return a line's first schema validation error, or null if the line is valid.

    Set `is_typed` if the row already has the columns from `cast_fields`, to avoid casting twice.
    """
    cases = [
        f"WHEN {fields_col} IS NULL THEN 'unreadable'",
        f"WHEN size({fields_col}) != {len(table.columns)} THEN 'wrong_field_count'",
    ]
    for i, (name, dtype) in enumerate(table.columns.items()):
        raw_value = f"get({fields_col}, {i})"
        typed_value = name if is_typed else _safe_cast_sql(raw_value, dtype)
        is_missing = f"{raw_value} IN {NULL_MARKERS_SQL}"
        if name in table.required:
            cases.append(
                f"WHEN {typed_value} IS NULL THEN IF({is_missing}, 'missing_{name}', 'bad_{name}')"
            )
        elif dtype != "string":
            cases.append(
                f"WHEN {typed_value} IS NULL AND NOT {is_missing} THEN 'bad_{name}'"
            )
    return F.expr(f"CASE {' '.join(cases)} END")


def _safe_cast_sql(raw_value: str, dtype: str) -> str:
    if dtype == "string":
        return f"CASE WHEN {raw_value} NOT IN {NULL_MARKERS_SQL} THEN {raw_value} END"
    typed_value = f"try_cast({raw_value} AS {dtype})"
    is_valid = rf"{raw_value} RLIKE r'\A{_TYPE_PATTERNS[dtype.partition('(')[0]]}\z'"
    if dtype == "double":
        is_valid += f" AND abs({typed_value}) < double('Infinity')"
    return f"CASE WHEN {is_valid} THEN {typed_value} END"
