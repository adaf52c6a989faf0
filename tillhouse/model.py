"""The retail data model: seven business tables, two landing tables, and their declared constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from tillhouse.errors import InvalidOptionError

START_DATE = date(2023, 1, 1)
END_DATE = date(2024, 12, 31)

# Expected rate of each anomaly type, as a fraction of rows (or of string values, for nulls).
DUPLICATE_RATE = 0.001
NULL_RATE = 0.05
OUT_OF_RANGE_RATE = 0.001
BROKEN_REFERENCE_RATE = 0.005

DISCOUNT_STEPS = (0, 5, 10, 15, 20)
MONEY_TYPE = "decimal(18,2)"
ARTICLE_STORE_KEYS = ("article_id", "store_id")
CATEGORY_LEVELS = ("category_l1", "category_l2", "category_l3")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition in the data model. The first column is the id column.

    Only `required` and `unique_id` are assumed to hold. `parents` (foreign keys), `labels` (allowed values) and
    `ranges` (inclusive) define valid data: the generator samples from them and the quality jobs validate against them.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...]
    unique_id: bool = True
    date_column: str | None = None
    parents: Mapping[str, "Table"] = field(default_factory=dict)
    labels: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    ranges: Mapping[str, tuple] = field(default_factory=dict)

    @property
    def id(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def text_columns(self) -> list[str]:
        return [
            name for name, data_type in self.columns.items() if data_type == "string"
        ]


PROVIDERS = Table(
    "providers",
    {
        "provider_id": "bigint",
        "legal_name": "string",
        "country": "string",
        "lead_days": "int",
        "quality_score": "double",
        "is_active": "int",
    },
    required=("provider_id", "is_active"),
    unique_id=False,
    labels={"country": ("CO", "MX", "PE", "CL", "AR")},
    ranges={"lead_days": (1, 29), "quality_score": (3, 5)},
)

STORES = Table(
    "stores",
    {
        "store_id": "bigint",
        "store_name": "string",
        "store_type": "string",
        "city_id": "bigint",
        "country_id": "bigint",
        "floor_m2": "int",
        "is_active": "int",
        "opened_on": "date",
    },
    required=("store_id", "city_id", "country_id", "is_active", "opened_on"),
    labels={"store_type": ("hypermarket", "supermarket", "convenience")},
)

ARTICLES = Table(
    "articles",
    {
        "article_id": "bigint",
        "barcode": "string",
        "description": "string",
        "category_l1": "int",
        "category_l2": "int",
        "category_l3": "int",
        "provider_id": "bigint",
        "list_price": MONEY_TYPE,
        "weight_kg": "double",
        "unit": "string",
        "is_active": "int",
        "created_at": "timestamp_ntz",
    },
    required=(
        "article_id",
        "category_l1",
        "category_l2",
        "category_l3",
        "provider_id",
        "list_price",
        "is_active",
        "created_at",
    ),
    unique_id=False,
    parents={"provider_id": PROVIDERS},
    labels={"unit": ("each", "kg", "litre", "pack", "box")},
    ranges={"list_price": (100, 50_000), "weight_kg": (0.1, 100)},
)

MEMBERS = Table(
    "members",
    {
        "member_id": "bigint",
        "registered_on": "date",
        "city_id": "bigint",
        "gender": "string",
        "age_band": "string",
        "preferred_channel": "string",
        "is_active": "int",
        "last_purchase_on": "date",
    },
    required=("member_id", "registered_on", "city_id", "is_active"),
    labels={
        "gender": ("M", "F", "O"),
        "age_band": ("18-25", "26-35", "36-50", "50+"),
        "preferred_channel": ("store", "online", "both"),
    },
)

SALES = Table(
    "sale_transactions",
    {
        "sale_id": "bigint",
        "member_id": "bigint",
        "store_id": "bigint",
        "article_id": "bigint",
        "sold_on": "date",
        "sold_at": "string",
        "quantity": "int",
        "unit_price": MONEY_TYPE,
        "discount_pct": "decimal(5,2)",
        "payment_type": "string",
        "channel": "string",
    },
    required=(
        "sale_id",
        "store_id",
        "article_id",
        "sold_on",
        "quantity",
        "unit_price",
        "discount_pct",
    ),
    unique_id=False,
    date_column="sold_on",
    parents={"member_id": MEMBERS, "store_id": STORES, "article_id": ARTICLES},
    labels={
        "payment_type": ("credit_card", "debit_card", "cash", "transfer"),
        "channel": ("store", "online", "app"),
    },
    ranges={
        "sold_on": (START_DATE, END_DATE),
        "quantity": (1, 99),
        "unit_price": (100, 10_000),
        "discount_pct": (0, 20),
    },
)

SNAPSHOTS = Table(
    "stock_snapshots",
    {
        "snapshot_id": "bigint",
        "article_id": "bigint",
        "store_id": "bigint",
        "snapshot_on": "date",
        "on_hand": "int",
        "in_transit": "int",
        "reserved": "int",
        "min_level": "int",
        "max_level": "int",
    },
    required=(
        "snapshot_id",
        "article_id",
        "store_id",
        "snapshot_on",
        "on_hand",
        "in_transit",
        "reserved",
    ),
    date_column="snapshot_on",
    parents={"article_id": ARTICLES, "store_id": STORES},
    ranges={"snapshot_on": (START_DATE, END_DATE), "on_hand": (0, 499)},
)

RETURNS = Table(
    "sale_returns",
    {
        "return_id": "bigint",
        "sale_id": "bigint",
        "article_id": "bigint",
        "store_id": "bigint",
        "returned_on": "date",
        "quantity": "int",
        "reason": "string",
        "channel": "string",
        "status": "string",
        "refund_amount": MONEY_TYPE,
    },
    required=("return_id", "article_id", "store_id", "returned_on", "quantity"),
    date_column="returned_on",
    parents={"sale_id": SALES, "article_id": ARTICLES, "store_id": STORES},
    labels={
        "reason": ("defect", "not_as_expected", "wrong_size", "changed_mind", "other"),
        "channel": ("store", "online"),
        "status": ("returned", "in_review", "refunded", "rejected"),
    },
    ranges={"returned_on": (START_DATE, END_DATE), "quantity": (1, 19)},
)

LANDING_FILES = Table(
    "landing_files",
    {
        "file_id": "bigint",
        "target_table": "string",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "expected_rows": "bigint",
    },
    required=("file_id", "target_table", "file_name", "received_at", "expected_rows"),
)

LANDING_LINES = Table(
    "landing_lines",
    {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
    required=("file_id", "line_no", "line_text"),
    unique_id=False,
)

# In dependency order: parent tables come before their children.
TABLES = (PROVIDERS, STORES, ARTICLES, MEMBERS, SALES, SNAPSHOTS, RETURNS)
TABLES_BY_NAME = {table.name: table for table in TABLES}

# The primary measure column of each fact table.
PRIMARY_MEASURE_COLUMNS = {SALES: "quantity", SNAPSHOTS: "on_hand", RETURNS: "quantity"}

# Tables into which the generator injects duplicates and nulls.
DIRTY_TABLES = (PROVIDERS, ARTICLES, SALES)

# Row count of each table in a standard dataset, before duplicates are added.
DEFAULT_ROW_COUNTS = {
    "providers": 800,
    "stores": 150,
    "articles": 5_000,
    "members": 50_000,
    "sale_transactions": 1_000_000,
    "stock_snapshots": 750_000,
    "sale_returns": 50_000,
}


def get_table(name: str) -> Table:
    if name not in TABLES_BY_NAME:
        raise InvalidOptionError(
            f"There is no table {name!r}; choose from {', '.join(TABLES_BY_NAME)}."
        )
    return TABLES_BY_NAME[name]
