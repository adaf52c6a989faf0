"""Erase lapsed members' personal data from the lake tables that reference them."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import JobFailedError
from tillhouse.functions.measures import month_of
from tillhouse.model import LANDING_FILES, LANDING_LINES, MEMBERS, SALES
from tillhouse.operators.joins import flag_orphan_keys, lookup
from tillhouse.session import run_concurrently, create_report_df
from tillhouse.sources import folders
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.lake import WriteDistribution, Lake

ZONE = "retained"

_MONTH_COLUMN = "month_start"
_RECORD_SCHEMA = (
    "table_name string, month_start date, "
    "rows_before bigint, rows_erased bigint, rows_after bigint, members_after bigint"
)


class MemberDataTable(NamedTuple):
    """A table with member data: its initial rows, member id expression, and whether erasure only nulls the id."""

    name: str
    source: DataFrame
    member: Column
    keeps_rows: bool = False


def erase_lapsed_members(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    bought_since: date = date(2024, 1, 1),
) -> DataFrame:
    """Erase lapsed members from the stored members, sales and landing lines, and report counts by month.

    A member has lapsed if they are inactive and have no sale on or after `bought_since`. Their record and the raw
    lines referencing them are deleted, and their sales are kept with a null member id. The first run writes the tables
    to the lake's `retained` zone, and only affected month partitions are rewritten. The job then verifies that no
    row references a lapsed member, and appends the counts, without member ids, to the audit zone.
    """
    lake = Lake.at(spark, lake_dir)
    member_tables = _get_member_data_tables(Dataset(spark, data_dir))
    with folders.scratch_scope(spark):
        _, sales_df, members_df = run_concurrently(
            spark, lambda table: _recover_table(lake, table), member_tables
        )
        recent_sales_df = sales_df.where(F.col("sold_on") >= bought_since)
        inactive_df = flag_orphan_keys(
            members_df.where("is_active = 0"), recent_sales_df, MEMBERS.id, "has_lapsed"
        )
        lapsed_ids_df = folders.materialize(
            inactive_df.where("has_lapsed").select(F.col(MEMBERS.id).alias("named"))
        )
        audit_rows = [
            row
            for table in member_tables
            for row in _erase_members(lake, table, lapsed_ids_df)
        ]
    audit_df = create_report_df(spark, audit_rows, _RECORD_SCHEMA)
    lake.table("audit", "erasures").append(
        audit_df.withColumn("recorded_at", F.current_timestamp()).coalesce(1)
    )
    return audit_df


def _get_member_data_tables(dataset: Dataset) -> list[MemberDataTable]:
    """Return the tables in erasure order. Members come last so that a retry can still identify lapsed members."""
    files_df = dataset.raw(LANDING_FILES).select(
        "file_id", "target_table", month_of("received_at").alias(_MONTH_COLUMN)
    )
    lines_df = lookup(
        dataset.raw(LANDING_LINES),
        files_df,
        "file_id",
        spread_by="line_no",
        how="inner",
    )
    # Malformed lines can also contain a member id, so split on every comma instead of parsing as CSV.
    id_position = (
        f"CASE target_table WHEN '{MEMBERS.name}' THEN 1 WHEN '{SALES.name}' THEN 2 END"
    )
    raw_id = F.expr(f"""replace(split_part(line_text, ',', {id_position}), '"')""")
    line_member_id = F.when(
        raw_id.try_cast("bigint").cast("string") == raw_id, raw_id.try_cast("bigint")
    )
    return [
        MemberDataTable(LANDING_LINES.name, lines_df, line_member_id),
        MemberDataTable(
            SALES.name,
            dataset.raw(SALES).withColumn(_MONTH_COLUMN, month_of("sold_on")),
            F.col(MEMBERS.id),
            keeps_rows=True,
        ),
        MemberDataTable(
            MEMBERS.name,
            dataset.raw(MEMBERS).withColumn(_MONTH_COLUMN, month_of("registered_on")),
            F.col(MEMBERS.id),
        ),
    ]


def _recover_table(lake: Lake, table: MemberDataTable) -> DataFrame:
    """Return the lake table after completing any interrupted overwrite, or create it from its source if missing."""
    lake_table = lake.table(ZONE, table.name, _MONTH_COLUMN)
    return (
        _replace_months_via_staging(lake, table)
        if lake_table.exists()
        else lake_table.replace(table.source)
    )


def _replace_months_via_staging(
    lake: Lake, table: MemberDataTable, replacement_df: DataFrame | None = None
) -> DataFrame:
    """Overwrite month partitions through a staging table, so that an interrupted overwrite loses no data."""
    lake_table = lake.table(
        ZONE, table.name, _MONTH_COLUMN, gather=WriteDistribution.NOT
    )
    staging_table = lake.table("state", f"erased_{table.name}", _MONTH_COLUMN)
    if replacement_df is not None:
        staging_table.replace(replacement_df)
    if staging_table.exists():
        lake_table.replace_partitions(staging_table.read(table.source.schema))
        staging_table.replace(table.source.limit(0))
    return lake_table.read(table.source.schema)


def _erase_members(
    lake: Lake, table: MemberDataTable, lapsed_ids_df: DataFrame
) -> list[tuple]:
    """Erase lapsed members from one table, verify the result, and return one audit row per month."""

    def flag_lapsed(df: DataFrame) -> DataFrame:
        checked_df = flag_orphan_keys(
            df.withColumn("named", table.member), lapsed_ids_df, "named", "is_current"
        )
        return checked_df.withColumn(
            "is_lapsed", F.expr("named IS NOT NULL AND NOT is_current")
        )

    def count_by_month(df: DataFrame, *extra_aggs: Column) -> dict[date, tuple]:
        counts_df = df.groupBy(_MONTH_COLUMN).agg(
            F.count("*"), F.count_if("is_lapsed"), *extra_aggs
        )
        return {row[0]: row[1:] for row in counts_df.collect()}

    lake_table = lake.table(ZONE, table.name, _MONTH_COLUMN)
    flagged_df = flag_lapsed(lake_table.read(table.source.schema))
    counts_before = count_by_month(flagged_df)
    if affected_months := [
        month for month, (_, lapsed_count) in counts_before.items() if lapsed_count
    ]:
        retained_df = flagged_df.where(F.col(_MONTH_COLUMN).isin(affected_months))
        if table.keeps_rows:
            retained_df = retained_df.withColumn(
                MEMBERS.id, F.when(~F.col("is_lapsed"), F.col(MEMBERS.id))
            )
        else:
            retained_df = retained_df.where("NOT is_lapsed")
        _replace_months_via_staging(
            lake, table, retained_df.select(*table.source.columns)
        )
        empty_months = [
            month
            for month, (row_count, lapsed_count) in counts_before.items()
            if lapsed_count == row_count and not table.keeps_rows
        ]
        lake_table.empty_folders(empty_months, like=table.source)

    has_member_id = MEMBERS.id in table.source.columns
    counts_after = count_by_month(
        flag_lapsed(lake_table.read(table.source.schema)),
        F.count_distinct("named") if has_member_id else F.lit(None),
    )
    if any(lapsed_count for _, lapsed_count, _ in counts_after.values()):
        raise JobFailedError(f"{table.name} still names lapsed members.")
    remaining_counts = {
        month: (row_count, member_count)
        for month, (row_count, _, member_count) in counts_after.items()
    }
    empty_counts = (0, 0 if has_member_id else None)
    return [
        (table.name, month, *counts, *remaining_counts.get(month, empty_counts))
        for month, counts in counts_before.items()
    ]
