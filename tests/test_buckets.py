"""Test that searches on bucketed objects match unbucketed results and shuffle only the hits."""

import re

import pytest

from catalogsift import Catalog, search_detailed
from catalogsift.operators.databases import database_scope
from catalogsift.operators.hits import COLUMN, NAME, detailed_hits
from catalogsift.operators.matching import keyword_list
from catalogsift.sources.buckets import BucketedObjects
from tests.snapshots import CASE_INSENSITIVE_COLLATION
from tests.test_plan_shapes import largest_task_share
from tests.test_search import CASES, searched


def in_buckets(spark, catalog, folder, n_buckets):
    BucketedObjects(spark, f"{folder}/it's a store").build(catalog, n_buckets)
    return BucketedObjects(spark, f"{folder}/it's a store").attach(catalog)


@pytest.fixture(scope="module")
def bucketed_shop(spark, shop, tmp_path_factory):
    return in_buckets(spark, shop, tmp_path_factory.mktemp("buckets"), 4)


@pytest.fixture(scope="module")
def lopsided(spark, snapshot_of, tmp_path_factory):
    """Build a skewed catalog: a third of objects share a parent, a third of columns an owner."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    object_ids = range(1, 9001)
    objects = [
        ("shop", n, 1, 0 if n % 3 else 1, f"lock{n}", "U", None) for n in object_ids
    ]
    snapshot = snapshot_of(
        catalog_databases=[("shop", CASE_INSENSITIVE_COLLATION)],
        catalog_schemas=[("shop", 1, "dbo")],
        catalog_objects=objects + objects[:100],
        catalog_columns=[("shop", n if n % 3 else 2, f"lock{n}") for n in object_ids],
    )
    catalog = Catalog.from_folder(session, snapshot)
    return in_buckets(session, catalog, tmp_path_factory.mktemp("buckets"), 16)


def find_hits_in_set(catalog, result_set):
    databases = database_scope(catalog.databases)
    return detailed_hits(catalog, databases, keyword_list(["lock"]), [result_set])


@pytest.mark.parametrize("case", CASES)
def test_bucketed_search_matches_unbucketed_search(shop, bucketed_shop, together, case):
    bucketed, unbucketed = together(
        lambda case: (searched(bucketed_shop, case), searched(shop, case))
    )
    assert sorted(bucketed, key=str) == sorted(unbucketed, key=str)


def test_bucketed_objects_are_joined_without_exchange(lopsided, capsys):
    find_hits_in_set(lopsided, COLUMN).explain()
    plan_nodes = re.findall(r"(?m)^([ :+-]*)(.*)$", capsys.readouterr().out)
    scan_indices = [
        index
        for index, (_, node) in enumerate(plan_nodes)
        if "catalogsift_objects" in node
    ]
    assert len(scan_indices) == 2
    for index in scan_indices:
        while "Join" not in plan_nodes[index][1]:
            assert "Exchange" not in plan_nodes[index][1]
            index = max(
                i
                for i in range(index)
                if len(plan_nodes[i][0]) < len(plan_nodes[index][0])
            )


@pytest.mark.parametrize(
    ("number", "hub"), [(NAME, "dbo.lock1"), (COLUMN, "dbo.lock2")]
)
def test_hits_for_skewed_parent_or_owner_are_balanced_across_tasks(
    lopsided, number, hub
):
    hits_df = find_hits_in_set(lopsided, number)
    parent_names = hits_df.toArrow()["parent_object_name"].to_pylist()
    assert len(parent_names) == 9000 and parent_names.count(hub) in (3000, 3001)
    assert largest_task_share(hits_df) < 0.1
    assert sorted(row.object_id for row in lopsided.hubs.collect()) == [1, 2]


def test_rebuild_overwrites_bucketed_objects(spark, shop, tmp_path):
    filtered_catalog = shop.replacing(
        catalog_objects=shop.objects.filter("db = 'strict'")
    )
    in_buckets(spark, shop, tmp_path, 2)
    hits_df = search_detailed(
        in_buckets(spark, filtered_catalog, tmp_path, 3), ["deadlock"], scope="body"
    )
    assert [row.db for row in hits_df.collect()] == ["strict"]


def test_no_permanent_table_remains_registered(spark, bucketed_shop):
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
