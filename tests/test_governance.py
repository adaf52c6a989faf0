"""Tests for role-based access control and de-identification of member data."""

import stat
from collections import Counter
from pathlib import Path

import pytest

from tests.support import (
    collect_by_key,
    run_reference_query,
    get_dataset_path,
    values,
    write_dataset,
)
from tillhouse.model import MEMBERS
from tillhouse.plans.members.governance import (
    PERSONAL_ATTRIBUTES,
    ROLES,
    suppress_rare_attributes,
    publish_governed_members,
    read_as,
)
from tillhouse.session import create_report_df
from tillhouse.sources.lake import Lake


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("governed"))
    publish_governed_members(spark, get_dataset_path("sf0.01"), lake_dir=root)
    return Lake(spark, root)


def test_analyst_members_table_is_complete_and_k_anonymous(lake):
    members_df = read_as(lake, "analyst", "members")
    assert set(members_df.columns) == {"member_token", *PERSONAL_ATTRIBUTES}
    group_sizes = Counter(members_df.select(*PERSONAL_ATTRIBUTES).collect())
    assert [(group_sizes.total(),)] == run_reference_query(
        "SELECT count(*) FROM members", get_dataset_path("sf0.01")
    )
    assert min(group_sizes.values()) >= 5
    for name, labels in MEMBERS.labels.items():
        assert {group[name] for group in group_sizes} == {None, *labels}


@pytest.mark.parametrize(
    ("bands", "shown"),
    [("aaaaabbbc", {"a": 5, None: 4}), ("aaabcd", {"a": 3, None: 3}), ("ab", {})],
)
def test_undersized_fully_suppressed_group_is_enlarged_or_dropped(spark, bands, shown):
    members_df = create_report_df(spark, [(band,) for band in bands], "band string")
    assert (
        Counter(
            values(suppress_rare_attributes(members_df, ["band"], min_group=3), "band")
        )
        == shown
    )


def test_steward_can_reidentify_purchases_with_token_vault(lake):
    purchases_df = read_as(lake, "analyst", "purchases")
    assert "member_id" not in purchases_df.columns
    totals_df = (
        purchases_df.join(read_as(lake, "steward", "token_vault"), "member_token")
        .groupBy("member_id")
        .sum("revenue")
    )
    query = "SELECT member_id, sum(amount) FROM sales SEMI JOIN members USING (member_id) GROUP BY 1"
    assert dict(totals_df.collect()) == dict(
        run_reference_query(query, get_dataset_path("sf0.01"))
    )


def test_viewer_totals_meet_minimum_group_size(lake):
    assert min(values(read_as(lake, "viewer", "purchase_totals"), "buyers")) >= 5


@pytest.mark.parametrize(
    ("role", "table"),
    [("analyst", "token_vault"), ("viewer", "members"), ("guest", "members")],
)
def test_role_cannot_read_higher_privilege_tables(lake, role, table):
    with pytest.raises(PermissionError):
        read_as(lake, role, table)


def test_role_directories_have_owner_only_permissions(lake):
    assert {
        stat.S_IMODE(Path(lake.root, "governed", role).stat().st_mode) for role in ROLES
    } == {0o700}


def test_republish_preserves_tokens_and_removes_deleted_members(
    spark, tmp_path, lake_dir
):
    def publish(name, *member_ids):
        data_dir = write_dataset(
            tmp_path / name,
            members=[{"member_id": member_id} for member_id in member_ids],
        )
        summary_df = publish_governed_members(
            spark, data_dir, lake_dir=lake_dir, min_group=2
        )
        assert collect_by_key(summary_df, "table_name", "row_count")[
            "analyst/members"
        ] == len(member_ids)
        return collect_by_key(
            read_as(Lake(spark, lake_dir), "steward", "token_vault"),
            "member_id",
            "member_token",
        )

    first = publish("first", 1, 2)
    second = publish("second", 2, 3)
    assert first[2] == second[2]
    assert set(
        values(read_as(Lake(spark, lake_dir), "analyst", "members"), "member_token")
    ) == {second[2], second[3]}
