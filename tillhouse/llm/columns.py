"""Helpers for transforming a caller's DataFrame without column name collisions.

Operators return the input columns plus their own. An output column replaces an input column of the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted


def quoted_col(column: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col(quoted(column))


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(quoted_col(column).cast("string"), F.lit("")))


def set_aside(docs: DataFrame, **inputs: Column) -> DataFrame:
    """Give the columns of `docs` temporary names and add `inputs`. `restore_columns` reverses the renaming."""
    aliased_cols = [
        quoted_col(name).alias(f"_aside_{index}")
        for index, name in enumerate(docs.columns)
    ]
    return docs.select(
        *aliased_cols, *[column.alias(name) for name, column in inputs.items()]
    )


def restore_columns(
    transformed: DataFrame, docs: DataFrame, **outputs: Column
) -> DataFrame:
    """Select the columns renamed by `set_aside` under their original names from `docs`, and add `outputs`."""
    output_cols = {name.lower(): (name, column) for name, column in outputs.items()}
    restored_cols = [
        output_cols.pop(name.lower(), (name, F.col(f"_aside_{index}")))
        for index, name in enumerate(docs.columns)
    ]
    names, columns = zip(*restored_cols, *output_cols.values())
    # Rename last, or an output expression could resolve to a new alias instead of the input column of the same name.
    return transformed.select(*columns).toDF(*names)


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    with_result = set_aside(docs, result=struct)
    fields = with_result.schema["result"].dataType.names
    return restore_columns(
        with_result, docs, **{name: F.col("result")[name] for name in fields}
    )


def document_key(doc_id: str, text: str) -> Column:
    """Build a sortable document key from the ID and a text hash, which distinguishes texts that share an ID."""
    return F.struct(
        quoted_col(doc_id).alias("id"), F.xxhash64(sanitize_text(text)).alias("version")
    )
