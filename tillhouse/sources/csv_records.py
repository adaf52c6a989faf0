"""Strict CSV parsing that splits each file across tasks, even when quoted values contain line breaks.

Spark's built-in reader uses one task per multiline file and silently repairs malformed quotes. This module reads
files as plain lines, in blocks. Whether a line ends inside quotes depends only on its text and its initial quote
state, so each block is summarized for both initial states and only those summaries are combined sequentially.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.errors import JobFailedError
from tillhouse.functions.csv_fields import ends_in_quotes, split_fields
from tillhouse.operators.joins import lookup
from tillhouse.sources.folders import materialize

# A quote left open beyond this size is treated as unterminated, and its record as malformed.
MAX_RECORD_BYTES = 64 << 20


class CsvTable(NamedTuple):
    """A parsed CSV: the header's column names and each data record's `field_values` (null if malformed)."""

    header: list[str]
    records: DataFrame


def read_csv_table(spark: SparkSession, path: str) -> CsvTable:
    """Materialize a CSV file, or a directory of files with the same header, skipping blank lines between records."""
    raw_df = spark.read.text(path, lineSep="\n")
    lines = raw_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS text",
    )
    if raw_df.where(ends_in_quotes(F.col("value"))).count():
        lines = _merge_multiline_records(materialize(lines))
    lines = lines.withColumn(
        "text", F.expr(r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)")
    )
    # Store parsed fields only for records with quotes. For the rest, splitting on read is cheaper than storing arrays.
    text = F.col("text")
    has_quotes = text.contains('"')
    record_cols = [
        F.when(has_quotes, split_fields(text)).alias("fields"),
        F.when(~has_quotes, text).alias("text"),
    ]
    materialized_df = materialize(
        lines.where("text != ''").select("file", "block", "place", *record_cols)
    )
    records = materialized_df.withColumn(
        "field_values", F.coalesce("fields", F.split(text, ",", -1))
    )

    header_positions = materialize(
        records.where("block = 0")
        .groupBy("file")
        .agg(F.min("place").alias("place"))
        .drop("file")
    )
    headers = (
        records.join(header_positions, "place", "left_semi")
        .select("field_values")
        .distinct()
        .take(2)
    )
    if len(headers) != 1 or headers[0].field_values is None:
        raise JobFailedError("Its files don't have one readable header.")
    return CsvTable(
        headers[0].field_values,
        records.join(header_positions, "place", "left_anti").select("field_values"),
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record into one row at the position of its first line."""
    fragments = materialize(_find_record_fragments(lines))
    size_checks = fragments.groupBy("record").agg(
        (F.sum("bytes") <= MAX_RECORD_BYTES).alias("fits")
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.when(F.col("fits"), F.struct("block", "place", "text")))
    )
    merged_records = (
        lines.join(lookup(fragments, size_checks, "record", spread_by="place"), "place")
        .groupBy("file", "record", "fits")
        .agg(
            F.min(F.struct("block", "place")).alias("first"),
            F.array_join(sorted_lines["text"], "\n").alias("text"),
        )
        .selectExpr("file", "first.*", """IF(fits, text, '"') AS text""")
    )
    return lines.join(fragments.select("place"), "place", "left_anti").unionByName(
        merged_records
    )


def _find_record_fragments(lines: DataFrame) -> DataFrame:
    """Return `place`, `bytes` and a `record` key (file and last line) for each line of a multiline record."""
    block_window = Window.partitionBy("file", "block")
    file_window = Window.partitionBy("file")
    transitions = lines.select(
        "file",
        "block",
        "place",
        (F.octet_length("text") + 1).alias("bytes"),
        ends_in_quotes(F.col("text")).alias("from_outside"),
        ends_in_quotes(F.concat(F.lit('"'), "text")).alias("from_inside"),
    )
    line_states = _propagate_quote_state(transitions, block_window.orderBy("place"))
    block_summaries = line_states.groupBy("file", "block").agg(
        *[
            F.expr(f"max_by({state}, place) AS {state}")
            for state in ("from_outside", "from_inside")
        ],
        *[
            F.expr(f"min(IF({state}, NULL, place)) AS first_end_{state}")
            for state in ("from_outside", "from_inside")
        ],
    )
    following_window = file_window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_record_end = F.expr(
        "IF(begins_inside, first_end_from_inside, first_end_from_outside)"
    )
    block_states = (
        _propagate_quote_state(block_summaries, file_window.orderBy("block"))
        .withColumn(
            "begins_inside",
            F.lag("from_outside", 1, False).over(file_window.orderBy("block")),
        )
        .select(
            "file",
            "block",
            "begins_inside",
            F.last(first_record_end, True).over(following_window).alias("next_end"),
        )
    )
    record_end_in_block = F.last(F.expr("IF(is_open, NULL, place)"), True).over(
        block_window.orderBy(F.desc("place"))
    )
    return (
        line_states.join(block_states, ["file", "block"])
        .withColumn("is_open", F.expr("IF(begins_inside, from_inside, from_outside)"))
        .withColumn(
            "was_open",
            F.coalesce(
                F.lag("is_open").over(block_window.orderBy("place")), "begins_inside"
            ),
        )
        .withColumn(
            "record",
            F.struct("file", F.coalesce(record_end_in_block, "next_end").alias("end")),
        )
        .where("is_open OR was_open")
        .select("place", "bytes", "record")
    )


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert the per-row quote state transitions `from_outside` and `from_inside` to cumulative ones over `window`.

    Each row preserves, toggles or unconditionally sets the state, so only the last set and the toggles after it matter.
    """
    parity_df = transitions.withColumn(
        "flipped",
        F.count_if(F.expr("from_outside > from_inside")).over(window) % 2 == 1,
    )
    forced_state = F.expr(
        "IF(from_outside = from_inside, from_outside != flipped, NULL)"
    )
    state_df = parity_df.withColumn(
        "setting", F.last(forced_state, ignorenulls=True).over(window)
    )
    return state_df.selectExpr(
        "* EXCEPT (from_outside, from_inside, flipped, setting)",
        "coalesce(setting, false) != flipped AS from_outside",
        "coalesce(setting, true) != flipped AS from_inside",
    )
