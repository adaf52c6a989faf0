"""Full lake refresh: loads all seven tables through bronze and silver, then builds the gold tables."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from operator import call
from threading import Event
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.errors import JobFailedError
from tillhouse.functions.measures import (
    available_units,
    is_out_of_stock,
    month_of,
    total_net_amount,
)
from tillhouse.model import ARTICLE_STORE_KEYS, SALES, SNAPSHOTS, TABLES, Table
from tillhouse.operators.dedupe import get_latest_per_key
from tillhouse.operators.profile import count_table_rows
from tillhouse.operators.rules import check_references, failed_rules_column
from tillhouse.session import run_concurrently
from tillhouse.sources.audit import DONE, SKIPPED, AuditLog, StepRecord, attempt
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.folders import is_same
from tillhouse.sources.lake import WriteDistribution, Lake

log = logging.getLogger(__name__)

GOLD_TABLES = ("member_rfm", "current_stockouts")


class RefreshStep(NamedTuple):
    """A step whose `write` overwrites a table and returns the stored rows. Runs after all steps in `needs` succeed."""

    write: Callable[[], DataFrame]
    needs: Sequence[str] = ()


def lake_refresh_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Refresh bronze, merged, silver, quarantine and gold in dependency order, and return table row counts.

    Each step overwrites its output and is recorded in the audit table. If a step fails, steps that don't
    depend on it still run before the job raises. Pass the `run_id` of an interrupted run to resume
    its unfinished steps.
    """
    lake = Lake.at(spark, lake_dir)
    if any(
        is_same(spark, data_dir, lake.zone(zone))
        for zone in ("merged", "silver", "quarantine")
    ):
        raise JobFailedError(
            "Refreshing a lake from its own refined tables would replace its raw ones."
        )
    audit_log = AuditLog(lake, run_id) if run_id else AuditLog(lake)
    log.info("This is run %s", audit_log.run_id)
    if unfinished_steps := run_steps(
        build_refresh_steps(Dataset(spark, data_dir), lake), audit_log
    ):
        raise JobFailedError(
            f"Run {audit_log.run_id} didn't finish {', '.join(unfinished_steps)}; see the audit table."
        )

    output_tables = [
        (zone, table.name)
        for zone in ("bronze", "silver", "quarantine")
        for table in TABLES
    ]
    output_tables += [("gold", name) for name in GOLD_TABLES]
    counts_df = count_table_rows(
        {
            f"{zone}/{name}": lake.table(zone, name).read(StructType())
            for zone, name in output_tables
        }
    )
    return counts_df.selectExpr(
        "split_part(table_name, '/', 1) AS lake_zone",
        "split_part(table_name, '/', 2) AS table_name",
        "row_count",
    )


def build_refresh_steps(source: Dataset, lake: Lake) -> dict[str, RefreshStep]:
    """Return the refresh steps keyed by name, in dependency order."""
    steps = {
        f"bronze/{table.name}": RefreshStep(partial(_write_bronze, source, lake, table))
        for table in TABLES
    }
    for table in TABLES:
        dependencies = [
            f"bronze/{input_table.name}"
            for input_table in (table, *table.parents.values())
        ]
        steps[f"merged/{table.name}"] = RefreshStep(
            partial(_write_merged, lake, table), dependencies
        )
    for table in TABLES:
        dependencies = [
            f"merged/{table.name}",
            *(f"silver/{parent.name}" for parent in table.parents.values()),
        ]
        steps[f"silver/{table.name}"] = RefreshStep(
            partial(_write_silver, lake, table), dependencies
        )
    steps["gold/member_rfm"] = RefreshStep(
        partial(_write_member_rfm, lake), [f"silver/{SALES.name}"]
    )
    steps["gold/current_stockouts"] = RefreshStep(
        partial(_write_current_stockouts, lake), [f"silver/{SNAPSHOTS.name}"]
    )
    return steps


def run_steps(steps: Mapping[str, RefreshStep], audit_log: AuditLog) -> list[str]:
    """Run each step not yet logged as done once its dependencies succeed. Return the names of unfinished steps.

    Each step is recorded as soon as it ends, so an interruption loses only the steps still in progress.
    """
    completed_steps = audit_log.finished_steps()
    end_events = {name: Event() for name in steps}

    def execute_when_ready(name: str) -> StepRecord:
        for dependency in steps[name].needs:
            end_events[dependency].wait()
            if dependency not in completed_steps:
                return StepRecord(name, SKIPPED, problem=f"It needs {dependency}.")
        return attempt(name, lambda: steps[name].write().count())

    def run_and_record(name: str) -> None:
        try:
            if name not in completed_steps:
                record = execute_when_ready(name)
                audit_log.record([record])
                if record.state == DONE:
                    completed_steps.add(name)
        finally:
            end_events[name].set()

    run_concurrently(audit_log.lake.spark, run_and_record, steps)
    return [name for name in steps if name not in completed_steps]


def _write_bronze(source: Dataset, lake: Lake, table: Table) -> DataFrame:
    # Tables extracted from the source system are already in bronze.
    if is_same(lake.spark, source.folder, lake.zone("bronze")):
        return source.raw(table)
    return lake.table("bronze", table.name).replace(source.raw(table))


def _write_merged(lake: Lake, table: Table) -> DataFrame:
    """Write one row per ID, with `failed_rules` listing foreign keys missing from the bronze parent tables.

    Invalid rows are kept, so queries return the same results as on bronze without deduplicating again.
    """
    bronze = _get_zone_dataset(lake, "bronze")
    df, rules = check_references(
        bronze.merged(table), table, bronze, spread_by=table.id
    )
    checked_df = df.select(*table.columns, failed_rules_column(rules))
    return _replace_merged(lake, "merged", table, checked_df, WriteDistribution.BY_SIZE)


def _write_silver(lake: Lake, table: Table) -> DataFrame:
    """Write merged rows that pass the referential integrity checks to silver, and quarantine the rest."""
    checked_df = lake.table("merged", table.name).read(
        f"{table.schema}, failed_rules array<string>"
    )
    valid_df = checked_df.where("size(failed_rules) = 0").select(*table.columns)
    invalid_df = checked_df.where("size(failed_rules) > 0").select(
        *table.columns, "failed_rules"
    )
    writes = [
        partial(
            _replace_merged, lake, "silver", table, valid_df, WriteDistribution.NOT
        ),
        partial(
            lake.table("quarantine", table.name).replace,
            invalid_df.hint("rebalance", table.id),
        ),
    ]
    return run_concurrently(lake.spark, call, writes)[0]


def _replace_merged(
    lake: Lake, zone: str, table: Table, rows: DataFrame, gather: WriteDistribution
) -> DataFrame:
    """Overwrite a table with deduplicated rows and mark it as merged. Tables with a date are partitioned by month."""
    partition_columns = (
        {"month_start": month_of(table.date_column)} if table.date_column else {}
    )
    stored_df = lake.table(zone, table.name, *partition_columns, gather=gather).replace(
        rows.withColumns(partition_columns)
    )
    _get_zone_dataset(lake, zone).mark_merged(table)
    return stored_df


def _write_member_rfm(lake: Lake) -> DataFrame:
    sales_by_member = (
        _get_zone_dataset(lake, "silver")
        .raw(SALES)
        .where("member_id IS NOT NULL")
        .groupBy("member_id")
    )
    rfm_df = sales_by_member.agg(
        F.max("sold_on").alias("last_sold_on"),
        F.count("*").alias("sale_count"),
        total_net_amount().alias("spend"),
    )
    return lake.table("gold", "member_rfm").replace(rfm_df)


def _write_current_stockouts(lake: Lake) -> DataFrame:
    latest_df = get_latest_per_key(
        _get_zone_dataset(lake, "silver").raw(SNAPSHOTS),
        ARTICLE_STORE_KEYS,
        ["snapshot_on", "snapshot_id"],
    )
    return lake.table("gold", "current_stockouts").replace(
        latest_df.where(is_out_of_stock()).withColumn("available", available_units())
    )


def _get_zone_dataset(lake: Lake, zone: str) -> Dataset:
    return Dataset(lake.spark, lake.zone(zone))
