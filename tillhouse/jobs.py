"""Job registry and per-job failure conditions.

A job is a function that takes a SparkSession, usually a dataset directory, and keyword options, and returns a DataFrame.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.learning import demand as demand_model
from tillhouse.learning import members as member_models
from tillhouse.learning import recommendations
from tillhouse.learning import returns as return_model
from tillhouse.learning import stockouts as stockout_model
from tillhouse.plans.lake import deliveries, ingest, marts, merges, refresh, restatement
from tillhouse.plans.loading import batches, columns, counts, csv_load, export, extract
from tillhouse.plans.members import activity, erasure, governance, rfm
from tillhouse.plans.quality import (
    checks,
    drift,
    duplicates,
    feeds,
    gates,
    outliers,
    profiles,
)
from tillhouse.plans.returns import analysis
from tillhouse.plans.sales import articles, baskets, totals
from tillhouse.plans.stock import (
    demand,
    positions,
    shipments,
    stockouts,
    supply,
    tuning,
)
from tillhouse.plans.synthesis import datasets, injection, subsets
from tillhouse.streaming import compaction
from tillhouse.streaming import landing as landing_stream
from tillhouse.streaming import returns as return_stream
from tillhouse.streaming import sales as sales_stream
from tillhouse.streaming import stock as stock_stream

Job = Callable[..., DataFrame]

JOBS_BY_SUBJECT: Mapping[str, Sequence[Job]] = {
    "Test data": (
        datasets.synthesize_retail_dataset,
        datasets.synthesize_sale_rows,
        datasets.synthesize_table,
        injection.inject_duplicates_and_nulls,
        injection.inject_out_of_range,
        injection.inject_broken_references,
        subsets.sample_consistent_dataset,
    ),
    "Loading": (
        export.export_csv_and_parquet,
        columns.normalize_null_spellings,
        columns.infer_csv_column_types,
        columns.create_table_statements,
        csv_load.load_csv_folder,
        csv_load.load_csv_files,
        csv_load.load_csv_to_database,
        batches.insert_batch_plan,
        batches.load_table,
        batches.load_restart_after_stop,
        counts.verify_table_counts,
        counts.verify_copy,
        extract.extract_table,
    ),
    "Lake": (
        ingest.bronze_ingest,
        ingest.silver_sales_from_csv,
        ingest.silver_table_from_csv,
        refresh.lake_refresh_end_to_end,
        marts.gold_store_month_mart,
        marts.sales_star_mart,
        merges.upsert_delivered_sales,
        merges.upsert_member_last_purchase,
        merges.article_price_history,
        merges.append_late_sales_by_month,
        restatement.restate_gold_sales,
        deliveries.reconcile_deliveries,
        deliveries.diff_delivered_members,
    ),
    "Quality": (
        duplicates.drop_exact_duplicates,
        duplicates.merge_duplicate_sales,
        duplicates.duplicate_audit,
        duplicates.duplicate_article_groups,
        profiles.null_profile,
        profiles.approx_column_cardinality,
        checks.orphan_check,
        checks.range_check,
        checks.domain_check,
        checks.barcode_check,
        checks.cross_column_check,
        outliers.price_outliers,
        outliers.approx_amount_percentiles,
        feeds.landing_defects,
        feeds.unusual_sales_days,
        drift.landed_value_drift,
        gates.quarantine_sales,
        gates.quality_scorecard,
    ),
    "Sales": (
        totals.category_rollup,
        totals.channel_payment_cube,
        totals.store_sales_calendar,
        totals.sales_by_weekday_hour,
        articles.article_abc_classes,
        articles.top_articles_per_store,
        articles.discount_elasticity,
        baskets.basket_article_pairs,
        baskets.frequent_article_sets,
    ),
    "Members": (
        rfm.rfm_scores,
        rfm.rfm_segments,
        rfm.rfm_segment_migration,
        activity.member_cohort_retention,
        activity.member_profile_revenue,
        activity.approx_distinct_members,
        governance.publish_governed_members,
        erasure.erase_lapsed_members,
    ),
    "Stock": (
        positions.stock_status,
        positions.latest_stock,
        positions.stock_cover_and_dead_stock,
        positions.stock_count_backlog,
        positions.month_end_stock_value,
        positions.stock_shrinkage,
        stockouts.stockout_runs,
        stockouts.sales_with_stock_asof,
        stockouts.stockout_days_by_category,
        stockouts.lost_sales_estimate,
        demand.safety_stock_levels,
        demand.smoothed_weekly_demand,
        supply.replenishment_list,
        supply.stock_transfer_plan,
        supply.provider_scorecard,
        shipments.inferred_deliveries,
        tuning.tune_stock_levels,
    ),
    "Returns": (
        analysis.return_checks,
        analysis.over_returned_sales,
        analysis.return_rates,
    ),
    "Streams": (
        landing_stream.stream_landing_ingest,
        sales_stream.stream_sales_dedupe,
        compaction.publish_streamed_sales,
        sales_stream.stream_store_daily_revenue,
        sales_stream.stream_member_rfm_totals,
        stock_stream.stream_current_stock,
        stock_stream.stream_stockout_alerts,
        return_stream.stream_return_matching,
    ),
    "Learning": (
        member_models.member_clusters,
        member_models.member_churn_risk,
        demand_model.demand_forecast,
        stockout_model.stockout_risk,
        return_model.return_risk,
        recommendations.article_recommendations,
    ),
}

JOBS: Mapping[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs
}

# These jobs always return their full report. A run counts as failed if any report row matches the SQL predicate.
FAILURE_CONDITIONS: Mapping[Job, str] = {
    csv_load.load_csv_folder: "load_state = 'failed'",
    csv_load.load_csv_to_database: "load_state = 'failed'",
    batches.load_table: "status = 'ERROR'",
    counts.verify_table_counts: "status = 'ERROR'",
    counts.verify_copy: "status = 'ERROR'",
    deliveries.reconcile_deliveries: "status IN ('missing', 'difference')",
}
