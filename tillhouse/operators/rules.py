"""Row-level data quality rules and reporting of the rules each row fails."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import true_condition_names
from tillhouse.model import Table
from tillhouse.operators.joins import flag_orphan_keys
from tillhouse.sources.dataset import Dataset


def is_out_of_range(table: Table, column: str) -> Column:
    """Check whether a value is outside the range that the model declares for its column."""
    return ~F.col(column).between(*table.ranges[column])


def check_references(
    rows: DataFrame, table: Table, dataset: Dataset, spread_by: str | None = None
) -> tuple[DataFrame, dict[str, Column]]:
    """Check the foreign keys of `rows` against their parent tables in `dataset`.

    Returns the rows with an orphan flag for each foreign key, and those flags as rules, such as `unknown_store`.
    """
    rules = {}
    for column, parent in table.parents.items():
        rule_name = f"unknown_{column.removesuffix('_id')}"
        rows = flag_orphan_keys(
            rows,
            dataset.raw(parent),
            column,
            rule_name,
            spread_by,
            like=dataset.raw(table),
        )
        rules[rule_name] = F.col(rule_name)
    return rows, rules


def failed_rules_column(rules: Mapping[str, Column]) -> Column:
    """Build the `failed_rules` column, listing alphabetically the rules whose failure condition is true."""
    return true_condition_names(dict(sorted(rules.items()))).alias("failed_rules")
