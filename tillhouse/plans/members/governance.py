"""Publish member data with role-based, least-privilege access.

- Stewards see unmasked member records and the vault that maps each member to a random token.
- Analysts see tokens instead of ids, monthly purchase totals instead of individual sales, and personal
  attributes suppressed to satisfy k-anonymity with k = `min_group`.
- Viewers see aggregates over at least `min_group` buyers, and no member-level data.

Each role has its own folder, accessible only to the owner and the role's group. Tokens are random rather
than derived from the id, so there is no key to leak and they can't be recomputed.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import dropwhile
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import month_of, sales_totals, sum_columns
from tillhouse.model import MEMBERS, SALES
from tillhouse.operators.joins import lookup
from tillhouse.operators.profile import count_table_rows
from tillhouse.session import run_concurrently, create_report_df
from tillhouse.sources import folders
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.lake import Lake

# Ordered from most to least privileged. Each role may also read the tables of the roles after it.
ROLES = ("steward", "analyst", "viewer")
# Quasi-identifiers that together could re-identify a member. Most useful first; suppressed in reverse order.
PERSONAL_ATTRIBUTES = (
    "age_band",
    "gender",
    "city_id",
    "preferred_channel",
    "registered_year",
)


def publish_governed_members(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    min_group: int = 5,
    role_groups: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish members and their purchases for each role, and return a catalog of the published tables.

    `role_groups` maps each role to its file system group. Member tokens are stable across runs.
    """
    dataset = Dataset(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    for role in ROLES:
        group = (role_groups or {}).get(role)
        folders.set_folder_permissions(
            spark, lake.zone(_get_role_zone(role)), "750" if group else "700", group
        )

    members_df = dataset.raw(MEMBERS)
    new_tokens_df = members_df.select(
        "member_id", F.expr("reflect('java.util.UUID', 'randomUUID') AS member_token")
    )
    vault_df = lake.table(_get_role_zone("steward"), "token_vault").append_new(
        new_tokens_df, ["member_id"]
    )
    monthly_sales_df = (
        dataset.merged(SALES)
        .groupBy("member_id", month_of("sold_on").alias("month_start"))
        .agg(*sales_totals())
    )
    suppressed_df = suppress_rare_attributes(
        _select_personal_attributes(members_df), PERSONAL_ATTRIBUTES, min_group
    )

    def publish_table(role: str, table_name: str, df: DataFrame) -> DataFrame:
        # Analyst rows are sorted by token, because the original row order would leak the member ids.
        return lake.table(_get_role_zone(role), table_name).replace(
            df if role != "analyst" else _pseudonymize(df, vault_df)
        )

    identified_df, profiles_df, purchases_df = run_concurrently(
        spark,
        lambda table_spec: publish_table(*table_spec),
        [
            ("steward", "members", members_df),
            ("analyst", "members", suppressed_df),
            ("analyst", "purchases", monthly_sales_df),
        ],
    )
    totals_df = publish_table(
        "viewer",
        "purchase_totals",
        _aggregate_purchases(profiles_df, purchases_df, min_group),
    )
    return _build_catalog(
        spark,
        [
            ("steward", "members", "access only", identified_df),
            ("steward", "token_vault", "access only", vault_df),
            (
                "analyst",
                "members",
                f"tokens; attributes shared by at least {min_group}",
                profiles_df,
            ),
            ("analyst", "purchases", "tokens; totals per month", purchases_df),
            (
                "viewer",
                "purchase_totals",
                f"totals of at least {min_group} buyers",
                totals_df,
            ),
        ],
    )


def read_as(lake: Lake, role: str, table_name: str) -> DataFrame:
    """Read the most detailed version of a published table that `role` may access."""
    for owner_role in dropwhile(lambda candidate: candidate != role, ROLES):
        if (table := lake.table(_get_role_zone(owner_role), table_name)).exists():
            return table.read()
    raise PermissionError(
        f"No table {table_name!r} is published for the role {role!r}."
    )


def suppress_rare_attributes(
    df: DataFrame, attributes: Sequence[str], min_group: int
) -> DataFrame:
    """Enforce k-anonymity by nulling attributes in reverse order until at least `min_group` rows share the rest.

    If the fully suppressed group is too small, the next smallest group is merged into it. Rows are only dropped if
    there are fewer than `min_group` in total. Suppression is computed on row counts per distinct combination.
    """
    combinations_df = df.groupBy(*attributes).agg(F.count("*").alias("_rows"))
    suppressed_df = combinations_df.withColumn("_combination", F.struct(*attributes))
    for name in reversed(attributes):
        meets_min_group = (
            F.sum("_rows").over(Window.partitionBy(*attributes)) >= min_group
        )
        suppressed_df = suppressed_df.withColumn(
            name, F.when(meets_min_group, F.col(name))
        )
    suppressed_df = _pad_suppressed_group(
        folders.materialize(suppressed_df), attributes, min_group
    )
    keyed_df = df.withColumn("_combination", F.struct(*attributes)).drop(*attributes)
    return lookup(keyed_df, suppressed_df, "_combination", how="inner").select(
        *df.columns
    )


def _pad_suppressed_group(
    suppressed_df: DataFrame, attributes: Sequence[str], min_group: int
) -> DataFrame:
    group_sizes_df = suppressed_df.groupBy(*attributes).agg(
        F.sum("_rows").alias("_rows")
    )
    smallest_groups = group_sizes_df.orderBy("_rows", *attributes).take(2)
    if not smallest_groups or smallest_groups[0]["_rows"] >= min_group:
        return suppressed_df
    if len(smallest_groups) == 1:
        return suppressed_df.limit(0)
    should_suppress = reduce(
        and_, [F.col(name).eqNullSafe(smallest_groups[1][name]) for name in attributes]
    )
    return suppressed_df.withColumns(
        {name: F.when(~should_suppress, F.col(name)) for name in attributes}
    )


def _get_role_zone(role: str) -> str:
    return f"governed/{role}"


def _select_personal_attributes(members_df: DataFrame) -> DataFrame:
    """Select the member id and quasi-identifiers. Unrecognized labels are nulled, as they may be free-text PII."""

    def null_if_invalid(name: str) -> Column:
        return F.when(F.col(name).isin(*MEMBERS.labels[name]), F.col(name)).alias(name)

    registered_year = F.year("registered_on").alias("registered_year")
    return members_df.select(
        "member_id", *map(null_if_invalid, MEMBERS.labels), "city_id", registered_year
    )


def _pseudonymize(df: DataFrame, vault_df: DataFrame) -> DataFrame:
    tokenized_df = vault_df.join(df, "member_id").drop("member_id")
    return tokenized_df.repartition("member_token").sortWithinPartitions("member_token")


def _aggregate_purchases(
    profiles_df: DataFrame, purchases_df: DataFrame, min_group: int
) -> DataFrame:
    grouped = purchases_df.join(profiles_df, "member_token").groupBy(
        "month_start", "age_band", "gender", "city_id"
    )
    totals_df = grouped.agg(
        F.count("*").alias("buyers"), *sum_columns("sale_count", "units", "revenue")
    )
    return totals_df.where(F.col("buyers") >= min_group)


def _build_catalog(
    spark: SparkSession, published_tables: Sequence[tuple[str, str, str, DataFrame]]
) -> DataFrame:
    metadata_df = create_report_df(
        spark,
        [
            (role, f"{role}/{name}", protection, ", ".join(df.columns))
            for role, name, protection, df in published_tables
        ],
        "role string, table_name string, protection string, columns string",
    )
    counts_df = count_table_rows(
        {f"{role}/{name}": df for role, name, _, df in published_tables}
    )
    return metadata_df.join(counts_df, "table_name").select(
        *metadata_df.columns, "row_count"
    )
