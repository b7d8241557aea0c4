"""Stores apply the change log correctly regardless of ordering, batching and duplicates."""

from datetime import datetime
from pathlib import Path

import pytest

from catalogsift import search_flat
from catalogsift.operators.changes import CatalogStore, IncrementalHitTable
from catalogsift.operators.databases import database_scope
from catalogsift.operators.history import KeywordTimeline
from catalogsift.operators.matching import keyword_list
from catalogsift.operators.mentions import find_broken_references
from catalogsift.plans import change_log, change_log_sql
from tests.comparing import assert_same_result, run_sql
from tests.snapshots import SHOP, make_change_row

CHANGE_LOG = [
    make_change_row(1, 10, "ALTER", "lock only", day=5, name="sync_v2"),
    make_change_row(2, 2, "DROP", None, day=5),
    make_change_row(3, 50, "CREATE", "x" * 4_000 + "dead", day=5, name="long"),
    make_change_row(4, 1, "DROP", None, day=5),
    # Late-arriving changes: these two have the earliest event times.
    make_change_row(5, 10, "ALTER", "dead again", day=2),
    make_change_row(6, 2, "ALTER", "dead", day=2),
]


@pytest.fixture(scope="module")
def log(catalog_of):
    return catalog_of(object_changes=CHANGE_LOG).table("object_changes")


def list_parquet_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def collect_differences(report_df):
    changed_df = report_df.filter("status <> 'kept'").select(
        "object_id", "keyword", "status"
    )
    return sorted(map(tuple, changed_df.collect()))


def test_late_changes_do_not_overwrite_updates_or_undo_drops(
    spark, shop, log, tmp_path
):
    store = CatalogStore(spark, str(tmp_path))
    store.load(shop)
    store.merge(log.filter("change_id <= 4"))
    files_after_merge = list_parquet_files(tmp_path)
    store.merge(log.filter("change_id > 4"))
    store.merge(log)
    assert list_parquet_files(tmp_path) == files_after_merge

    objects = {
        row.object_id: row for row in store.inventory().filter("db = 'shop'").collect()
    }
    assert sorted(objects) == [*range(3, 12), 50]
    assert (objects[10].name, objects[10].change_id) == ("sync_v2", 1)
    assert (objects[50].fragments, objects[50].chars) == (2, 4_004)
    hits = search_flat(store.as_catalog(shop), ["dead"], "shop").collect()
    assert [row.object_name for row in hits] == [
        "dbo.long",
        "dbo.two_parts",
        "dbo.DF_deadlock",
    ]


def test_refresh_is_idempotent(spark, shop, log, tmp_path):
    keywords = keyword_list(["dead", "lock"])
    table = IncrementalHitTable(
        spark, str(tmp_path), database_scope(shop.databases), keywords
    )
    table.load(shop.definitions)
    assert collect_differences(table.refresh(log.filter("change_id > 4"))) == [
        (2, "lock", "removed")
    ]
    assert collect_differences(table.refresh(log)) == [
        (2, "dead", "removed"),
        (10, "dead", "removed"),
        (10, "lock", "added"),
        (50, "dead", "added"),
    ]
    files_after_refresh = list_parquet_files(tmp_path)
    assert {row.status for row in table.refresh(log).collect()} == {"kept"}
    assert list_parquet_files(tmp_path) == files_after_refresh


@pytest.mark.parametrize(
    "job", [change_log.catalog_merge_changes, change_log.hits_refresh_from_changes]
)
def test_job_rerun_writes_no_new_files(spark, snapshot_of, tmp_path, job):
    snapshot = snapshot_of(**SHOP, object_changes=CHANGE_LOG)
    job(spark, snapshot, output=str(tmp_path))
    first_run_files = list_parquet_files(tmp_path)
    job(spark, snapshot, output=str(tmp_path))
    assert first_run_files and list_parquet_files(tmp_path) == first_run_files


def test_reference_is_broken_only_if_name_is_not_reused(shop, catalog_of):
    changes = [
        make_change_row(1, 1, "DROP", None, day=1),
        make_change_row(2, 10, "ALTER", None, day=1, name="sync_v2"),
        make_change_row(3, 11, "DROP", None, day=1),
        make_change_row(
            4,
            60,
            "CREATE",
            "[dbo].[Orders] dbo.orders dbo.sync dbo.wait",
            day=2,
            name="wait",
        ),
    ]
    broken_df = find_broken_references(
        shop, catalog_of(object_changes=changes).table("object_changes")
    )
    assert sorted(map(tuple, broken_df.collect())) == [
        ("shop", 60, "dbo.orders", 2, "dropped", 1),
        ("shop", 60, "dbo.sync", 1, "renamed", 2),
    ]


def test_daily_trend_uses_utc_regardless_of_session_time_zone(spark, awkward):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    expected = run_sql(awkward, change_log_sql.KEYWORD_DAILY_TREND)
    assert_same_result(change_log.keyword_daily_trend(session, awkward), expected)


def test_as_of_rejects_naive_datetime(shop, log):
    databases = database_scope(shop.databases)
    keywords = keyword_list(["dead"])
    with pytest.raises(ValueError, match="time zone"):
        KeywordTimeline(shop.definitions, log, databases, keywords).as_of(
            datetime(2025, 3, 1)
        )
