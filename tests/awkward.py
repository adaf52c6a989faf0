"""A small dataset of edge cases allowed by the data model. All data, including the malformed lines, is synthetic.

Values are sampled from short lists so that ties, duplicates, stock recounts and boundary dates are common.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_dataset
from tillhouse.model import (
    ARTICLES,
    MEMBERS,
    PROVIDERS,
    RETURNS,
    SALES,
    SNAPSHOTS,
    STORES,
    Table,
)

INT32_MAX = 2**31 - 1
INT64_MAX = 2**63 - 1

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "null",
    " store",
    "STORE",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "\N{SHOPPING TROLLEY}",
    "\N{FULLWIDTH TILDE}",
    'a,"b"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    "007",
]
BOUNDARY_DATES = [
    date.fromisoformat(day)
    for day in (
        "1970-01-01 2022-12-04 2022-12-05 2022-12-31 2023-01-01 2023-01-02 2023-12-31 2024-01-01 2024-02-29 "
        "2024-10-02 2024-10-03 2024-12-29 2024-12-30 2024-12-31 2025-01-01 2124-02-29"
    ).split()
]
IDS = {
    PROVIDERS: [1, 2, 3, 4, -5],
    STORES: [1, 2, 3, 4, 5, 2**40],
    ARTICLES: [1, 2, 3, 4, 5, 0, -1, 2**53 + 1, INT64_MAX],
    MEMBERS: [*range(1, 23), -64, INT64_MAX],
    SALES: [*range(-3, 900), INT64_MAX, -INT64_MAX - 1],
}
# (typical values, edge-case values), looked up by column name with a fallback to the data type.
VALID_AND_INVALID_VALUES = {
    "sold_at": (
        ["09:05", "23:59", "00:00"],
        ["24:00", "9:05", "09:60", "09:05\n", " 09:05", ""],
    ),
    "barcode": (
        [f"{code:013d}" for code in range(25)],
        ["4006381333931", " 4006381333931", "40063813339", "NA"],
    ),
    "description": (
        [f"{word} {size}" for word in ("Tea", "tea", " TEA") for size in range(20)],
        [*EDGE_CASE_STRINGS, "x" * 4001],
    ),
    "created_at": (
        [datetime(2020, 1, 1)],
        [datetime(2024, 1, 1, 23, 59, 59), datetime(2023, 3, 12, 2, 30)],
    ),
    "quantity": ([1, 1, 2, 3, 19, 99], [0, -2, 20, 100, 99_000, INT32_MAX]),
    "discount_pct": ([0, 5, 10, 20], ["20.01", 100, "999.99", "-0.01"]),
    "on_hand": ([0, 0, 1, 5, 12, 40, 499], [-3, 500, INT32_MAX, -INT32_MAX - 1]),
    "reserved": ([0, 0, 1, 5], [-1, INT32_MAX]),
    "in_transit": ([0, 0, 3], [-1, INT32_MAX]),
    "min_level": ([5, 10, 12], [0, 50, INT32_MAX]),
    "max_level": ([12, 50], [0, -INT32_MAX]),
    "lead_days": ([1, 7, 29], [0, -4, 10_000]),
    "is_active": ([1], [0, 1]),
    "string": (["Plaza", "Bay"], EDGE_CASE_STRINGS),
    "double": ([3.0, 4.5, 0.1], [float("nan"), float("inf"), -0.0, 100.5]),
    "decimal(18,2)": (
        [100, 100, "100.01", 250, 10_000],
        [0, "-0.01", "99.99", "10000.01", "99999999.99"],
    ),
    "int": ([1, 2], [3]),
    "bigint": ([1, 2], [3]),
}
MALFORMED_VALUES = [
    "",
    "NA",
    "abc",
    " 1",
    "+1",
    "1e3",
    "1.",
    "1.234",
    "2147483648",
    "9" * 20,
    "2023-02-29",
    "2024-1-1",
]


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    generator = _EdgeCaseGenerator(seed)
    tables = {
        PROVIDERS: generator.with_copies(PROVIDERS, IDS[PROVIDERS], 4),
        STORES: generator.with_copies(STORES, IDS[STORES], 0),
        ARTICLES: generator.with_copies(
            ARTICLES, [*IDS[ARTICLES], *range(100, 110)], 12
        ),
        MEMBERS: generator.with_copies(MEMBERS, [*IDS[MEMBERS], 500, 501], 0),
        SALES: generator.with_copies(SALES, IDS[SALES], 300) + generator.baskets(),
        SNAPSHOTS: generator.with_copies(SNAPSHOTS, [*range(-5, 700), INT64_MAX], 0),
        RETURNS: generator.with_copies(RETURNS, [*range(250), INT64_MAX], 0),
    }
    return write_dataset(
        output_dir,
        **{table.name: rows for table, rows in tables.items()},
        **generator.landing(),
    )


class _EdgeCaseGenerator(random.Random):
    def with_copies(
        self, table: Table, ids: list[int], num_duplicates: int
    ) -> list[dict]:
        """Generate one row per ID plus exact, incomplete or conflicting duplicates. About half duplicate the first row."""
        rows = [self.row(table, row_id) for row_id in ids]
        for _ in range(num_duplicates):
            original = self.choice([rows[0], self.choice(rows)])
            column = self.choice(list(table.columns))
            rows.append(
                original | {column: self.row(table, original[table.id])[column]}
            )
        self.shuffle(rows)
        return rows

    def row(self, table: Table, row_id: int) -> dict:
        return {
            column: row_id if column == table.id else self.value(table, column)
            for column in table.columns
        }

    def value(self, table: Table, column: str) -> object:
        if column not in table.required and self.random() < 0.12:
            return None
        if column in table.parents:
            parent_ids = IDS[table.parents[column]]
            return (
                parent_ids[0]
                if self.random() < 0.45
                else self.choice([*parent_ids[:60], 999_999])
            )
        if column in table.labels:
            return self.mostly(table.labels[column], EDGE_CASE_STRINGS)
        if table.columns[column] == "date":
            return self.mostly(
                [date(2023, 1, 1) + timedelta(self.randrange(0, 731, 5))],
                BOUNDARY_DATES,
            )
        typical_values, edge_cases = (
            VALID_AND_INVALID_VALUES.get(column)
            or VALID_AND_INVALID_VALUES[table.columns[column]]
        )
        return self.mostly(typical_values, edge_cases)

    def mostly(self, typical_values: list, edge_cases: list) -> object:
        return self.choice(typical_values if self.random() < 0.75 else edge_cases)

    def baskets(self) -> list[dict]:
        """Generate enough market baskets to produce frequent itemsets of up to four articles."""
        sales = []
        for _ in range(45):
            base_sale = self.row(SALES, 0)
            for article_id in self.choices(IDS[ARTICLES][:5], k=9):
                sales.append(
                    base_sale
                    | {"sale_id": 10_000 + len(sales), "article_id": article_id}
                )
        return sales

    def landing(self) -> dict[str, list[dict]]:
        """Generate landing files for all tables but stores. Only returns and snapshots have no quoting or field-count errors."""
        files = []
        lines = []
        for file_id in range(1, 41):
            table = self.choice(
                [
                    PROVIDERS,
                    ARTICLES,
                    ARTICLES,
                    MEMBERS,
                    SALES,
                    SALES,
                    SNAPSHOTS,
                    RETURNS,
                ]
            )
            csv_lines = [
                self.line(table)
                for _ in range(300 if file_id == 1 else self.randrange(25))
            ]
            manifest_entry = {
                "file_id": file_id,
                "target_table": (
                    table.name if self.random() < 0.9 else table.name.upper()
                ),
                "file_name": f"{self.randrange(25)}.csv",
                "received_at": datetime(2025, 1, self.randint(1, 9), 6),
                "expected_rows": len(csv_lines) + self.choice([0, 0, 1, -2]),
            }
            if file_id % 13:
                files.append(manifest_entry)
            if file_id % 17:
                numbered_lines = enumerate([",".join(table.columns), *csv_lines], 1)
                lines += [
                    {"file_id": file_id, "line_no": line_no, "line_text": text}
                    for line_no, text in numbered_lines
                ]
        return {"landing_files": files, "landing_lines": lines}

    def line(self, table: Table) -> str:
        values = self.row(
            table, self.choice([*IDS.get(table, [1])[:30], 77_777, 77_778])
        ).values()
        fields = [
            "" if value is None else " ".join(str(value).splitlines())
            for value in values
        ]
        if self.random() < 0.2:
            fields[self.randrange(len(fields))] = self.choice(MALFORMED_VALUES)
        line = ",".join(map(self.quoted, fields))
        if table in (SNAPSHOTS, RETURNS) or self.random() < 0.85:
            return line
        return self.choice(
            [
                "",
                line + ",",
                line[: len(line) // 2],
                '"' + line,
                line + ',"a"b',
                line + '"',
            ]
        )

    def quoted(self, field: str) -> str:
        """Quote a CSV field when required, and occasionally when it is not."""
        should_quote = "," in field or '"' in field or self.random() < 0.03
        return '"' + field.replace('"', '""') + '"' if should_quote else field
