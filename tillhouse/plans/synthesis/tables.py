"""Generate valid synthetic tables for the retail model at any scale.

Each table is a single projection over a range of ids, with no shuffles, joins or Python UDFs.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import model
from tillhouse.errors import InvalidOptionError
from tillhouse.functions.draws import RowRandomGenerator
from tillhouse.functions.text import ean13_check_digit
from tillhouse.model import Table

MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 5_000_000
CITY_COUNT = 5

# Store dates advance one day per row and article timestamps one hour per row. Many more rows would overflow them.
MAX_DATED_ROWS = 2_000_000_000

# Word lists for generating synthetic names.
PLACES = (
    "Andes",
    "Bay",
    "Cedar",
    "Delta",
    "Harbour",
    "Lagoon",
    "Meadow",
    "Plaza",
    "River",
    "Summit",
    "Valley",
)
INDUSTRIES = (
    "Distribution",
    "Farms",
    "Foods",
    "Imports",
    "Industries",
    "Supplies",
    "Textiles",
    "Trading",
)
LEGAL_FORMS = ("Group", "Inc", "Ltd", "SA")
PRODUCT_ADJECTIVES = (
    "classic",
    "compact",
    "deluxe",
    "everyday",
    "family",
    "fresh",
    "light",
    "organic",
    "premium",
)
PRODUCT_NOUNS = (
    "beans",
    "blanket",
    "cable",
    "coffee",
    "juice",
    "kettle",
    "lamp",
    "rice",
    "shirt",
    "soap",
    "towel",
)


@dataclass(frozen=True)
class GenerationConfig:
    """Settings for data generation. Business dates range from `start` (inclusive) to `end` (exclusive)."""

    volumes: Mapping[str, int] = field(default_factory=lambda: model.DEFAULT_ROW_COUNTS)
    seed: int = 42
    start: date = model.START_DATE
    end: date = model.END_DATE
    countries: Sequence[str] = model.PROVIDERS.labels["country"]
    category_count: int = 6

    def __post_init__(self) -> None:
        for table_name, row_count in self.volumes.items():
            if row_count < 0 or (
                row_count > MAX_DATED_ROWS
                and table_name in (model.STORES.name, model.ARTICLES.name)
            ):
                raise InvalidOptionError(f"{table_name} can't have {row_count} rows.")
            model.get_table(table_name)
        if self.end <= self.start:
            raise InvalidOptionError("The date range must hold at least one day.")


def generate_table(
    spark: SparkSession, table: Table, blueprint: GenerationConfig
) -> DataFrame:
    """Generate a table with ids from 1, sampling the model's foreign keys and categorical values uniformly."""
    row_count = blueprint.volumes[table.name]
    draws = RowRandomGenerator(blueprint.seed, table.name, F.col("id"))
    columns = {table.id: F.col("id")}
    for name, parent in table.parents.items():
        columns[name] = draws.integer(name, 1, max(blueprint.volumes[parent.name], 1))
    for name, allowed_values in table.labels.items():
        columns[name] = draws.choice(name, allowed_values)
    columns |= _COLUMN_GENERATORS[table](draws, blueprint)

    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    ids = spark.range(
        1,
        row_count + 1,
        numPartitions=max(1, parallelism, math.ceil(row_count / MAX_ROWS_PER_TASK)),
    )
    df = ids.select(
        *[
            columns[name].cast(dtype).alias(name)
            for name, dtype in table.columns.items()
        ]
    )
    if table is model.ARTICLES:
        df = df.withColumn(
            "barcode", F.concat("barcode", ean13_check_digit("barcode").cast("string"))
        )
    return df


def _generate_provider_columns(
    draws: RowRandomGenerator, blueprint: GenerationConfig
) -> dict[str, Column]:
    ranges = model.PROVIDERS.ranges
    return {
        "legal_name": _random_phrase(
            draws, "legal_name", PLACES, INDUSTRIES, LEGAL_FORMS
        ),
        "country": draws.choice("country", blueprint.countries),
        "lead_days": draws.integer("lead_days", *ranges["lead_days"]),
        "quality_score": draws.hundredths("quality_score", *ranges["quality_score"]),
        "is_active": draws.chance("is_active", 0.9),
    }


def _generate_store_columns(
    draws: RowRandomGenerator, blueprint: GenerationConfig
) -> dict[str, Column]:
    return {
        "store_name": _random_phrase(draws, "store_name", ("Market",), PLACES),
        "city_id": draws.integer("city_id", 1, CITY_COUNT),
        "country_id": F.lit(1),
        "floor_m2": draws.integer("floor_m2", 500, 4_999),
        "is_active": draws.chance("is_active", 0.95),
        "opened_on": F.expr("date_add(DATE'2015-01-01', int(id - 1))"),
    }


def _generate_article_columns(
    draws: RowRandomGenerator, blueprint: GenerationConfig
) -> dict[str, Column]:
    ranges = model.ARTICLES.ranges
    return {
        "barcode": F.lpad(
            draws.integer("barcode", 0, 10**12 - 1).cast("string"), 12, "0"
        ),
        "description": _random_phrase(
            draws, "description", PLACES, PRODUCT_ADJECTIVES, PRODUCT_NOUNS
        ),
        "category_l1": draws.integer("category_l1", 1, blueprint.category_count),
        "category_l2": draws.integer("category_l2", 1, 3),
        "category_l3": draws.integer("category_l3", 1, 5),
        "list_price": draws.hundredths("list_price", *ranges["list_price"]),
        "weight_kg": draws.hundredths("weight_kg", *ranges["weight_kg"]),
        "is_active": draws.chance("is_active", 0.95),
        "created_at": F.expr(
            "TIMESTAMP_NTZ'2020-01-01 00:00:00' + make_dt_interval(0, int(id - 1))"
        ),
    }


def _generate_member_columns(
    draws: RowRandomGenerator, blueprint: GenerationConfig
) -> dict[str, Column]:
    return {
        "registered_on": draws.day("registered_on", blueprint.start, blueprint.end),
        "city_id": draws.integer("city_id", 1, CITY_COUNT),
        "is_active": draws.chance("is_active", 0.9),
        "last_purchase_on": draws.day(
            "last_purchase_on", blueprint.start, blueprint.end
        ),
    }


def _generate_sale_columns(
    draws: RowRandomGenerator, blueprint: GenerationConfig
) -> dict[str, Column]:
    ranges = model.SALES.ranges
    return {
        "sold_on": draws.day("sold_on", blueprint.start, blueprint.end),
        "sold_at": draws.clock_time("sold_at"),
        "quantity": draws.integer("quantity", *ranges["quantity"]),
        "unit_price": draws.hundredths("unit_price", *ranges["unit_price"]),
        "discount_pct": draws.choice("discount_pct", model.DISCOUNT_STEPS),
    }


def _generate_snapshot_columns(
    draws: RowRandomGenerator, blueprint: GenerationConfig
) -> dict[str, Column]:
    return {
        "snapshot_on": draws.day("snapshot_on", blueprint.start, blueprint.end),
        "on_hand": draws.integer("on_hand", *model.SNAPSHOTS.ranges["on_hand"]),
        "in_transit": draws.integer("in_transit", 0, 199),
        "reserved": draws.integer("reserved", 0, 99),
        "min_level": draws.integer("min_level", 10, 49),
        "max_level": draws.integer("max_level", 200, 999),
    }


def _generate_return_columns(
    draws: RowRandomGenerator, blueprint: GenerationConfig
) -> dict[str, Column]:
    return {
        "returned_on": draws.day("returned_on", blueprint.start, blueprint.end),
        "quantity": draws.integer("quantity", *model.RETURNS.ranges["quantity"]),
        "refund_amount": draws.hundredths("refund_amount", 1_000, 100_000),
    }


def _random_phrase(
    draws: RowRandomGenerator, name: str, *vocabularies: Sequence[str]
) -> Column:
    return F.concat_ws(
        " ",
        *[draws.choice(f"{name}/{i}", words) for i, words in enumerate(vocabularies)],
    )


_COLUMN_GENERATORS: Mapping[
    Table, Callable[[RowRandomGenerator, GenerationConfig], dict[str, Column]]
] = {
    model.PROVIDERS: _generate_provider_columns,
    model.STORES: _generate_store_columns,
    model.ARTICLES: _generate_article_columns,
    model.MEMBERS: _generate_member_columns,
    model.SALES: _generate_sale_columns,
    model.SNAPSHOTS: _generate_snapshot_columns,
    model.RETURNS: _generate_return_columns,
}
