"""Generate complete synthetic datasets, sized from an existing dataset or from explicit row counts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import model
from tillhouse.errors import JobFailedError
from tillhouse.functions.draws import RowRandomGenerator
from tillhouse.model import SALES, TABLES, Table
from tillhouse.operators import anomalies
from tillhouse.operators.frames import union_all
from tillhouse.operators.ids import compute_id_stats
from tillhouse.operators.profile import count_nulls
from tillhouse.plans.synthesis.tables import GenerationConfig, generate_table
from tillhouse.session import run_concurrently, create_report_df
from tillhouse.sources import files, folders
from tillhouse.sources.dataset import Dataset


@dataclass(frozen=True)
class AnomalyRates:
    duplicates: float
    nulls: float
    out_of_range: float
    broken_references: float


def synthesize_retail_dataset(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    output_dir: str | None = None,
    formats: Sequence[str] = files.FORMATS,
    volumes: Mapping[str, int] | None = None,
    seed: int = 42,
    start: date = model.START_DATE,
    end: date = model.END_DATE,
    countries: Sequence[str] = GenerationConfig.countries,
    category_count: int = GenerationConfig.category_count,
    spoiled_tables: Sequence[str] = tuple(table.name for table in model.DIRTY_TABLES),
    duplicate_rate: float = model.DUPLICATE_RATE,
    null_rate: float = model.NULL_RATE,
    out_of_range_rate: float = 0.0,
    broken_reference_rate: float = 0.0,
) -> DataFrame:
    """Generate all seven tables, inject anomalies, export the tables and return a summary of the output.

    Each table's number of ids comes from `volumes`, falling back to `data_dir` and then to its default row count.
    The `spoiled_tables` get duplicates and nulls in string columns, and optionally outliers and orphan foreign
    keys. Existing output is overwritten, and the summary is computed from the written files.
    """
    output_path = output_dir or folders.new_scratch_path(spark, "synthetic")
    if data_dir and folders.is_same(spark, output_path, data_dir):
        raise JobFailedError(
            "The synthetic tables would replace the real ones; choose another output folder."
        )
    files.validate_formats(formats)
    dirty_tables = [model.get_table(name) for name in spoiled_tables]
    rates = AnomalyRates(
        duplicate_rate, null_rate, out_of_range_rate, broken_reference_rate
    )
    config = GenerationConfig(
        _resolve_row_counts(spark, data_dir, TABLES, volumes),
        seed,
        start,
        end,
        countries,
        category_count,
    )

    def export_table(table: Table) -> None:
        df = generate_table(spark, table, config)
        if table in dirty_tables:
            df = _with_anomalies(df, table, config, rates)
        run_concurrently(
            spark,
            lambda file_format: files.write_export(
                df, output_path, table.name, file_format
            ),
            formats,
        )

    run_concurrently(spark, export_table, TABLES)
    return _summarize_written_tables(spark, output_path, formats)


def synthesize_sale_rows(
    spark: SparkSession, data_dir: str, *, rows: int | None = None, seed: int = 42
) -> DataFrame:
    """Generate `rows` valid sales for load tests, defaulting to the number of sales in the dataset."""
    return synthesize_table(spark, data_dir, table=SALES.name, rows=rows, seed=seed)


def synthesize_table(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    table: str,
    rows: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Generate `rows` valid rows for one table, falling back to its size in `data_dir` or its default row count.

    Foreign keys range from 1 to the parent table's number of ids, taken from `data_dir` or the defaults.
    """
    target_table = model.get_table(table)
    row_counts = _resolve_row_counts(
        spark,
        data_dir,
        [target_table, *target_table.parents.values()],
        None if rows is None else {table: rows},
    )
    return generate_table(spark, target_table, GenerationConfig(row_counts, seed))


def _resolve_row_counts(
    spark: SparkSession,
    data_dir: str | None,
    tables: Sequence[Table],
    overrides: Mapping[str, int] | None,
) -> dict[str, int]:
    """Resolve each table's row count from `overrides`, then its distinct id count in `data_dir`, then the default."""
    row_counts = {**model.DEFAULT_ROW_COUNTS, **(overrides or {})}
    if data_dir and (
        tables_to_count := [
            table for table in tables if table.name not in (overrides or {})
        ]
    ):
        dataset = Dataset(spark, data_dir)
        ids = union_all(
            dataset.raw(table).selectExpr(
                f"'{table.name}' AS name", f"{table.id} AS id"
            )
            for table in tables_to_count
        )
        id_counts = dict(
            compute_id_stats(ids, "id", by=["name"])
            .select("name", "distinct_ids")
            .collect()
        )
        row_counts |= {
            table.name: id_counts.get(table.name, 0) for table in tables_to_count
        }
    return row_counts


def _with_anomalies(
    df: DataFrame, table: Table, config: GenerationConfig, rates: AnomalyRates
) -> DataFrame:
    """Inject anomalies. Values are corrupted first, so a duplicate differs from its original only in nulls."""
    rng = RowRandomGenerator(config.seed, table.name, F.col(table.id))
    if rates.out_of_range and table in model.PRIMARY_MEASURE_COLUMNS:
        df = anomalies.inject_outlier_values(
            df,
            model.PRIMARY_MEASURE_COLUMNS[table],
            table.date_column,
            rates.out_of_range,
            rng,
        )
    if rates.broken_references:
        for foreign_key, parent in table.parents.items():
            parent_df = generate_table(df.sparkSession, parent, config)
            df = anomalies.inject_orphan_keys(
                df, foreign_key, parent_df, rates.broken_references, rng
            )
    row_count = config.volumes[table.name]
    df = anomalies.inject_duplicates_and_nulls_distinct(
        df, row_count, rates.duplicates, rates.nulls, rng
    )
    return df.selectExpr(
        *[
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in table.columns.items()
        ]
    )


def _summarize_written_tables(
    spark: SparkSession, output_path: str, formats: Sequence[str]
) -> DataFrame:
    """Count each table's rows in every format, and profile ids and nulls in the format that is cheapest to read."""
    profiled_format = "parquet" if "parquet" in formats else formats[0]
    row_count_columns = [f"{fmt}_rows" for fmt in files.FORMATS]

    def read_row_metrics(table: Table, file_format: str) -> DataFrame:
        df = files.read_export(
            spark, output_path, table.name, file_format, table.schema
        )
        metric_columns = [
            F.lit(int(name == f"{file_format}_rows")).alias(name)
            for name in row_count_columns
        ]
        if file_format == profiled_format:
            metric_columns += [
                F.col(table.id).alias("id"),
                count_nulls(table.columns).alias("null_cells"),
            ]
        return df.select(F.lit(table.name).alias("table_name"), *metric_columns)

    empty_table_placeholders = create_report_df(
        spark, [(table.name,) for table in TABLES], "table_name string"
    )
    row_metrics = union_all(
        [
            empty_table_placeholders,
            *(read_row_metrics(table, fmt) for table in TABLES for fmt in formats),
        ]
    )
    table_stats = compute_id_stats(
        row_metrics, "id", by=["table_name"], added=[*row_count_columns, "null_cells"]
    )
    return table_stats.select(
        "table_name",
        *row_count_columns,
        "distinct_ids",
        "min_id",
        "max_id",
        "null_cells",
    )
