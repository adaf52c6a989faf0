"""Restatement of published totals after corrections, with an audit log of every changed value."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import month_of, zero_if_null, sales_totals
from tillhouse.model import LANDING_FILES, SALES
from tillhouse.operators.dedupe import get_latest_per_key
from tillhouse.operators.joins import lookup
from tillhouse.sources.commits import AppendTable, KeyedTable
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.folders import materialize
from tillhouse.sources.lake import WriteDistribution, Lake, LakeTable
from tillhouse.sources.landing import DELIVERY_ORDER, Delivery

GROUP_KEYS = ["store_id", "sale_month"]
# Maps each metric column to its delta column.
CHANGE_COLUMNS = {
    "sale_count": "count_change",
    "units": "units_change",
    "revenue": "revenue_change",
}

_LOG_SCHEMA = (
    "run_month date, store_id bigint, sale_month date, sale_count bigint, units bigint, revenue decimal(38,6), "
    "count_change bigint, units_change bigint, revenue_change decimal(38,6)"
)


@dataclass(frozen=True)
class Books:
    """The tables updated by a restatement run, in write order. Run n is commit n of each; run 0 is the initial load.

    Commits are idempotent, and a run is complete once it is committed to the log. An interrupted run can
    therefore be retried, using the file list it already recorded.
    """

    files: AppendTable
    silver: KeyedTable
    totals: KeyedTable
    gold: LakeTable
    log: AppendTable

    @classmethod
    def of(cls, lake: Lake) -> "Books":
        return cls(
            AppendTable(
                lake.spark,
                lake.path("state", "restated_files"),
                "file_id bigint, run_month date",
            ),
            KeyedTable(
                lake.spark,
                lake.path("silver", "restated_sales"),
                SALES.schema,
                keys=[SALES.id],
            ),
            KeyedTable(
                lake.spark,
                lake.path("state", "restated_totals"),
                _LOG_SCHEMA,
                keys=GROUP_KEYS,
            ),
            lake.table(
                "gold",
                "store_month_sales",
                "sale_month",
                gather=WriteDistribution.WHOLE,
            ),
            AppendTable(lake.spark, lake.path("audit", "restatements"), _LOG_SCHEMA),
        )

    def start(self, sales: DataFrame) -> None:
        self.files.commit(self.files.read(before=0), 0)
        totals_df = self.totals.commit(
            self.silver.commit(sales, 0).transform(_aggregate_monthly_sales), 0
        )
        self.gold.replace(totals_df.select(*GROUP_KEYS, *CHANGE_COLUMNS))
        self.log.commit(totals_df.limit(0), 0)

    def run(self, commit_no: int, files_df: DataFrame, delivered_df: DataFrame) -> None:
        files_df = self.files.commit(files_df, commit_no)
        lines_df = lookup(
            delivered_df, files_df, "file_id", spread_by="line_no", how="inner"
        )
        upserted_df = self.silver.commit(
            get_latest_per_key(lines_df, [SALES.id], DELIVERY_ORDER), commit_no
        )
        replaced_df = self.silver.read(before=commit_no).join(
            upserted_df.select(SALES.id), SALES.id, "left_semi"
        )
        restated_df = _compute_restatements(
            self.totals.read(before=commit_no),
            _aggregate_monthly_sales(upserted_df),
            _aggregate_monthly_sales(replaced_df),
        )
        restated_df = self.totals.commit(
            restated_df.withColumn("run_month", F.lit(files_df.first().run_month)),
            commit_no,
        )
        if changed_months := [
            row.sale_month
            for row in restated_df.select("sale_month").distinct().collect()
        ]:
            current_totals_df = self.totals.read().where(
                F.col("sale_month").isin(changed_months) & (F.col("sale_count") > 0)
            )
            self.gold.replace_folders(
                materialize(current_totals_df.select(*GROUP_KEYS, *CHANGE_COLUMNS)),
                changed_months,
            )
        self.log.commit(restated_df, commit_no)


def restate_gold_sales(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Apply delivered sales to silver and to the gold totals by store and month, and return the full change log.

    Files are processed in one run per month of receipt. Each line replaces an entire sale, so a run retracts
    the previous version's contribution and overwrites only the affected gold partitions. Files that were
    already applied are skipped, and malformed lines are quarantined.
    """
    dataset = Dataset(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    tables = Books.of(lake)
    delivery = Delivery.of(dataset, SALES).stored()
    lake.table("quarantine", "sales_lines").append_new(
        delivery.rejected(), ["file_id", "line_no"]
    )
    if tables.log.next_commit() == 0:
        tables.start(dataset.merged(SALES))

    manifest_df = dataset.raw(LANDING_FILES).where(F.col("target_table") == SALES.name)
    manifest_df = manifest_df.select(
        "file_id", month_of("received_at").alias("run_month")
    )
    while True:
        commit_no = tables.log.next_commit()
        pending_files_df = manifest_df.join(
            tables.files.read(before=commit_no), "file_id", "left_anti"
        )
        if (run_month := pending_files_df.agg(F.min("run_month")).first()[0]) is None:
            return tables.log.read()
        tables.run(
            commit_no,
            pending_files_df.where(F.col("run_month") == run_month),
            delivery.rows(),
        )


def _aggregate_monthly_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy("store_id", month_of("sold_on").alias("sale_month")).agg(
        *sales_totals()
    )


def _compute_restatements(
    before: DataFrame, added_df: DataFrame, retracted_df: DataFrame
) -> DataFrame:
    """Return the updated totals and their deltas for each group in which at least one metric changed."""
    deltas = {
        delta_column: zero_if_null(f"added.{metric}") - zero_if_null(f"taken.{metric}")
        for metric, delta_column in CHANGE_COLUMNS.items()
    }
    changes_df = (
        added_df.alias("added")
        .join(retracted_df.alias("taken"), GROUP_KEYS, "full")
        .withColumns(deltas)
    )
    changes_df = changes_df.select(*GROUP_KEYS, *deltas).where(
        " OR ".join(f"{delta_column} != 0" for delta_column in deltas)
    )
    updated_totals = {
        metric: zero_if_null(metric) + F.col(delta_column)
        for metric, delta_column in CHANGE_COLUMNS.items()
    }
    return changes_df.join(
        before.select(*GROUP_KEYS, *CHANGE_COLUMNS), GROUP_KEYS, "left"
    ).withColumns(updated_totals)
