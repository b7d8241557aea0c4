"""Tests for each job's trickiest rule, with hand-computed results. All text is synthetic."""

from datetime import UTC, date, datetime
from functools import partial

import pytest

from catalogsift.plans import all_jobs
from tests.snapshots import (
    BINARY_COLLATION,
    ACCENT_INSENSITIVE_COLLATION,
    CASE_INSENSITIVE_COLLATION,
    SHOP,
)

DATABASES = [
    ("a", CASE_INSENSITIVE_COLLATION),
    ("x", BINARY_COLLATION),
    ("fr", ACCENT_INSENSITIVE_COLLATION),
    ("cold", None),
    ("SSISDB", CASE_INSENSITIVE_COLLATION),
]


def march_timestamp(day):
    return datetime(2025, 3, day, tzinfo=UTC)


def item(object_id, name, object_type="P", parent=0, schema=1, db="a"):
    return db, object_id, schema, parent, name, object_type.ljust(2), None


def text(object_id, *fragments, db="a"):
    return [(db, object_id, seq, fragment) for seq, fragment in enumerate(fragments, 1)]


def make_change_row(change_id, object_id, day, new_text, action="ALTER", db="a"):
    return (
        change_id,
        *item(object_id, "p", db=db),
        action,
        new_text,
        march_timestamp(day),
        march_timestamp(28),
    )


def make_snapshot_tables(objects=(), texts=(), columns=(), keywords=(), **tables):
    """Build snapshot tables with every object, fragment and column row duplicated."""
    return {
        "catalog_databases": DATABASES,
        "catalog_schemas": [(db, 1, "dbo") for db, _ in DATABASES],
        "catalog_objects": list(objects) * 2,
        "catalog_definitions": [fragment for rows in texts for fragment in rows] * 2,
        "catalog_columns": list(columns) * 2,
        "watch_keywords": list(zip(keywords)),
        **tables,
    }


RAW_DATABASE_LIST = "'shop',[SHOP],,\tshop,ssisdb,offline"
SAVED_SEARCH_TABLES = SHOP | {
    "saved_searches": [
        (1, "flat", ["LOCK", "letters"], None, "both", None, RAW_DATABASE_LIST),
        (2, "detailed", ["flag", "_svc"], "any", None, True, None),
        (3, "flat", ["a", "A", ""], "most", "names", None, None),
        (4, "Flat", ["dead"], None, None, None, "ssisdb"),
    ]
}
WATCHLIST_TABLES = make_snapshot_tables(
    [item(1, "t", "U"), item(2, "DF_Lock", "D", 1), item(3, "lock", "S")]
    + [item(4, "lock", schema=9)],
    [text(1, "LOCK", "a\nb lock", "a", "xb"), text(3, "lock"), text(4, "lock")],
    [("a", 1, "Lock"), ("a", 1, "lock"), ("a", 3, "lock")],
    ["lock", "a_b", "dbo"],
    broker_contracts=[("fr", "Lôck"), ("x", "Lock")],
    broker_services=[("fr", "Lôck"), ("cold", "lock")],
)
MANY_KEYWORDS_TABLES = make_snapshot_tables(
    texts=[
        text(1, "k00000 k24999"),
        text(2, "k00000", "k24999 k12345"),
        text(3, "k00000"),
    ],
    keywords=[f"k{number:05}" for number in range(25_000)],
)
OBJECT_REFERENCE_TABLES = make_snapshot_tables(
    [
        item(1, "T", "U"),
        item(2, "p"),
        item(3, "bare"),
        item(4, "far"),
        item(5, "t", "V"),
    ],
    [
        text(
            2,
            "[DBO].[",
            "t] dbo.t dbo.p bare dbo.t2 r.lock_id lock_id2 LOCK_ID a.dbo.z dbo.",
        ),
        text(7, "A.dbo.far a.dbo.far a..far x.dbo.own nosuch.dbo.t", db="x"),
        text(8, "dbo.t lock_id"),
    ],
    [("a", 1, "Lock_Id")],
)
OBJECT_ACCESS_TABLES = make_snapshot_tables(
    [item(1, "T", "U"), item(2, "p")],
    [
        text(
            9,
            *[
                "select 'update dbo.t' from dbo.t\n",
                "exec dbo.p\n",
                "delete /* from\n",
                "dbo.t\n",
            ],
            *[
                "*/ from\n",
                "-- why\n",
                "'\n",
                "'\n",
                "[dbo].[T] truncate table dbo.t insert\n",
            ],
            *["into dbo.t merge dbo.t using(dbo.t) update dbo.t select 1 into dbo.t"],
        ),
        text(1, "from dbo.t"),
    ],
)
DRIFT_TABLES = make_snapshot_tables(
    [item(1, "p"), item(1, "P", db="x"), item(1, "p", db="cold")],
    [
        text(1, "go\nde", "ad"),
        text(1, "go\ndead", db="x"),
        text(1, "go \r\nLock", db="cold"),
    ],
)
CHANGE_LOG_TABLES = make_snapshot_tables(
    texts=[text(1, "lock"), text(2, "dead")],
    object_changes=[
        make_change_row(8, 1, 15, "lock"),
        make_change_row(7, 1, 15, "clean"),
        make_change_row(7, 1, 15, "clean"),
        make_change_row(3, 1, 16, "lock", "DROP"),
        make_change_row(9, 1, 17, "dead", db="cold"),
    ],
)

EXAMPLES = {
    "saved_searches_validate": (
        SAVED_SEARCH_TABLES,
        (1, "all", "both", False, None),
        (2, "any", "names", True, None),
        (3, "most", "names", False, "bad_keyword"),
        (4, "all", "names", False, "bad_profile"),
    ),
    "database_list_items": (
        SAVED_SEARCH_TABLES,
        (1, 1, "shop", "online"),
        (1, 2, "SHOP", "online"),
        (1, 3, "", "empty"),
        (1, 4, "\tshop", "unknown"),
        (1, 5, "ssisdb", "online"),
        (1, 6, "offline", "offline"),
        (4, 1, "ssisdb", "system"),
    ),
    "saved_searches_databases": (
        SAVED_SEARCH_TABLES,
        (1, "shop", CASE_INSENSITIVE_COLLATION, 2),
        (1, "SSISDB", CASE_INSENSITIVE_COLLATION, 1),
        (1, "offline", None, 1),
        (2, "shop", CASE_INSENSITIVE_COLLATION, 1),
        (2, "audit", CASE_INSENSITIVE_COLLATION, 1),
        (2, "strict", BINARY_COLLATION, 1),
    ),
    "saved_searches_run_flat": (
        SAVED_SEARCH_TABLES,
        (1, "shop", "dbo.dead_letters", "V", "VIEW", ["letters", "LOCK"], 2),
    ),
    "saved_searches_run_detailed": (
        SAVED_SEARCH_TABLES,
        (2, "shop", "deadlock_flag", "C", "COLUMN")
        + ("dbo.sysdeadlock", "S", "SYSTEM_TABLE", 3, ["flag"], 1),
        (
            2,
            "shop",
            "deadlock_svc",
            "SB",
            "SB_CONTRACT",
            None,
            None,
            None,
            4,
            ["_svc"],
            1,
        ),
        (
            2,
            "shop",
            "deadlock_svc",
            "SB",
            "SB_SERVICE",
            None,
            None,
            None,
            4,
            ["_svc"],
            1,
        ),
    ),
    "flat_pooled_report": (
        SHOP
        | {
            "saved_searches": [
                (1, "flat", ["sync", "LOCK"], "all", "both", None, "audit,shop")
            ]
        },
        (1, "shop", "dbo.sync", "P", "SQL_STORED_PROCEDURE", ["LOCK", "sync"], 2, 1),
        (1, "audit", "dbo.sync", "P", "SQL_STORED_PROCEDURE", ["LOCK", "sync"], 2, 1),
    ),
    "detailed_pooled_report": (
        SAVED_SEARCH_TABLES,
        (2, "shop", "deadlock_flag", "C", "COLUMN")
        + ("dbo.sysdeadlock", "S", "SYSTEM_TABLE", 3, ["flag"], 1, 1),
        (
            2,
            "shop",
            "deadlock_svc",
            "SB",
            "SB_CONTRACT",
            None,
            None,
            None,
            4,
            ["_svc"],
            2,
            2,
        ),
        (
            2,
            "shop",
            "deadlock_svc",
            "SB",
            "SB_SERVICE",
            None,
            None,
            None,
            4,
            ["_svc"],
            2,
            2,
        ),
    ),
    "change_line_diffs": (
        make_snapshot_tables(
            texts=[text(1, "a\r", "\nb\n\nb")],
            object_changes=[
                make_change_row(5, 1, 2, "b\na\r"),
                make_change_row(6, 1, 2, None),
                make_change_row(2, 1, 3, "a\nb"),
                make_change_row(1, 1, 4, "a", "DROP"),
            ]
            * 2,
        ),
        (5, "a", 1, march_timestamp(2), None, "b", 2, 1),
        (1, "a", 1, march_timestamp(4), 2, "a", 1, 0),
        (1, "a", 1, march_timestamp(4), 2, "b", 1, 0),
    ),
    "table_access_matrix": (OBJECT_ACCESS_TABLES, ("a", 9, 1, 1, 1, 2, 1, 2, 1)),
    "watchlist_definition_hits": (
        WATCHLIST_TABLES,
        ("a", 1, "lock", "dbo.t", "U", 2),
        ("a", 1, "a_b", "dbo.t", "U", 1),
    ),
    "watchlist_object_name_hits": (
        WATCHLIST_TABLES,
        ("a", 2, "lock", "DF_Lock", "D", "dbo.t", "U"),
    ),
    "watchlist_column_hits": (
        WATCHLIST_TABLES,
        ("a", 1, "Lock", "lock", "dbo.t", "U", "dbo.t.Lock"),
        ("a", 1, "lock", "lock", "dbo.t", "U", "dbo.t.lock"),
    ),
    "watchlist_broker_hits": (
        WATCHLIST_TABLES,
        ("fr", "Lôck", "SB", "SB_CONTRACT", 4, "lock"),
        ("fr", "Lôck", "SB", "SB_SERVICE", 4, "lock"),
    ),
    "watchlist_keyword_totals": (
        WATCHLIST_TABLES,
        ("lock", 1, 1, 2, 2, 2),
        ("a_b", 1, 0, 0, 0, 1),
        ("dbo", 0, 0, 0, 0, 0),
    ),
    "hit_counts_rollup": (
        WATCHLIST_TABLES,
        (0, None, None, None, 4, 3),
        (1, "lock", None, None, 3, 3),
        (1, "a_b", None, None, 1, 1),
        (2, "lock", "a", None, 3, 3),
        (2, "a_b", "a", None, 1, 1),
        *((3, "lock", "a", object_type, 1, 1) for object_type in "USP"),
        (3, "a_b", "a", "U", 1, 1),
    ),
    "keyword_pairs": (
        MANY_KEYWORDS_TABLES,
        ("k00000", "k12345", 1, 3, 1 / 3),
        ("k00000", "k24999", 2, 3, 2 / 3),
        ("k12345", "k24999", 1, 2, 1 / 2),
    ),
    "watchlist_redundant_keywords": (
        MANY_KEYWORDS_TABLES,
        ("k12345", 1, ["k00000", "k24999"]),
        ("k24999", 2, ["k00000"]),
    ),
    "hit_lines": (
        make_snapshot_tables(
            texts=[text(1, "\n🔒 LO", "CK lock\r", None, "\ndéad\r\r\ndead\r\r")]
        ),
        ("a", 1, 2, "lock", 3, 2, "🔒 LOCK lock"),
        ("a", 1, 4, "dead", 1, 1, "dead\r"),
    ),
    "search_whole_words": (
        make_snapshot_tables(
            texts=[text(1, "lock_id no", "lock lock2 élock 'lo", "ck' dead", "line")]
        ),
        ("a", 1, "lock", 2, 3),
    ),
    "search_code_comments_strings": (
        make_snapshot_tables(
            texts=[
                text(
                    1,
                    "/*/ lock /* *",
                    "/ lock '-- lock''' [lock] -",
                    "- ' lock\nlock 'lock",
                )
            ]
        ),
        ("a", 1, "lock", 3, 2, 2),
    ),
    "same_name_drift": (
        DRIFT_TABLES,
        ("a", 1, "dbo.p", 3, 2, 2, 1, None),
        ("x", 1, "dbo.p", 3, 2, 2, 1, None),
        ("cold", 1, "dbo.p", 3, 2, 1, None, 1),
    ),
    "same_name_drift_lines": (
        DRIFT_TABLES,
        ("dbo.p", "dead", 3, 2, "a"),
        ("dbo.p", "Lock", 3, 1, "cold"),
    ),
    "search_with_exclusions": (
        make_snapshot_tables(
            [item(object_id, "p") for object_id in (1, 2, 3)],
            [
                text(1, "update no", "lock dead"),
                text(2, "update deadlock", "nolock"),
                text(3, "update lock"),
            ],
        ),
        ("a", 1, "dbo.p", "P", 1, None),
    ),
    "search_by_parent": (
        make_snapshot_tables(
            [item(1, "dead", "U"), item(2, "lock", "TR", 1), item(3, "dead", parent=2)]
            + [item(4, "deadlock", parent=99)],
            [text(2, "lock", "lock")],
            [("a", 1, "lock"), ("a", 1, "LOCK")],
        ),
        ("a", 1, "dbo.dead", "U", 1, 4),
        ("a", 4, "dbo.deadlock", "P", 1, 1),
    ),
    "collation_blind_spots": (
        make_snapshot_tables(
            [item(1, "Lock", db="x"), item(1, "Dépôt"), item(1, "Dépôt", db="fr")],
            [text(1, "Invoice LOCK", db="x")],
            [("x", 1, "DEAD"), ("x", 1, "dead"), ("x", 1, "dépôt"), ("x", 1, "DEPOT")],
        ),
        ("x", 1, "name", "lock", "case"),
        ("x", 1, "text", "Invoice", "case"),
        ("x", 1, "columns", "depot", "case"),
        ("a", 1, "name", "depot", "accent"),
    ),
    "search_coverage": (
        make_snapshot_tables(
            [item(1, "p"), item(2, "s", "S", schema=9), item(1, "p", db="gone")],
            [text(1, "", None), text(7, "orphan")],
        ),
        ("a", "searched", 2, 1, 1, 1, 1),
        ("gone", "uncatalogued", 1, 1, 0, 0, 0),
        ("cold", "offline", 0, 0, 0, 0, 0),
        ("SSISDB", "system", 0, 0, 0, 0, 0),
        *((db, "searched", 0, 0, 0, 0, 0) for db in ("x", "fr")),
    ),
    "object_references": (OBJECT_REFERENCE_TABLES, ("a", 2, 1, 2), ("a", 2, 5, 2)),
    "unreferenced_objects": (OBJECT_REFERENCE_TABLES, ("a", 2, "dbo.p", "P")),
    "unresolved_references": (OBJECT_REFERENCE_TABLES, ("a", 2, "dbo.t2", 1)),
    "cross_database_references": (OBJECT_REFERENCE_TABLES, ("x", "a", 1, 1, 2)),
    "column_impact": (OBJECT_REFERENCE_TABLES, ("a", 1, "Lock_Id", 2, 2)),
    "search_as_of": (CHANGE_LOG_TABLES, ("a", 1, None, 1, 8), ("a", 2, 1, None, None)),
    "keyword_history": (
        CHANGE_LOG_TABLES,
        ("a", 1, "lock", 1, None, None, 7, march_timestamp(15)),
        ("a", 1, "lock", 2, 8, march_timestamp(15), 3, march_timestamp(16)),
        ("a", 2, "dead", 1, None, None, None, None),
    ),
    "keyword_daily_trend": (
        CHANGE_LOG_TABLES,
        ("lock", date(2025, 3, 15), 1, 1, 1),
        ("lock", date(2025, 3, 16), 0, 1, 0),
        ("lock", date(2025, 3, 17), 0, 0, 0),
        *(("dead", date(2025, 3, day), 0, 0, 1) for day in (15, 16, 17)),
        *(("nolock", date(2025, 3, day), 0, 0, 0) for day in (15, 16, 17)),
    ),
    "keyword_precision": (
        make_snapshot_tables(
            hit_reviews=[
                (1, "a", 1, "lock", True),
                (2, "a", 1, "lock", False),
                (3, "a", 2, "lock", True),
                (4, "a", 3, "lock", None),
            ]
        ),
        ("lock", 2, 1, 0.75, pytest.approx(0.19787, abs=1e-5)),
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(spark, snapshot_of, name):
    tables, *expected = EXAMPLES[name]
    columns = all_jobs()[name](spark, snapshot_of(**tables)).toArrow().to_pydict()
    assert sorted(zip(*columns.values()), key=repr) == sorted(expected, key=repr)


def test_table_access_is_detected_across_passage_boundaries(
    spark, snapshot_of, monkeypatch
):
    monkeypatch.setattr("catalogsift.operators.texts.BLOCK_FRAGMENTS", 2)
    test_worked_example(spark, snapshot_of, "table_access_matrix")


def test_pooled_report_runs_and_validates_ad_hoc_search(spark, snapshot_of):
    run_report = partial(
        all_jobs()["detailed_pooled_report"], spark, snapshot_of(**SHOP)
    )
    rows = run_report(
        for_keywords=["sync", "wait"], match="any", databases="shop,shop,audit"
    ).collect()
    assert [
        (row.db, row.object_name, row.multiplicity, row.sort_rank) for row in rows
    ] == [
        ("audit", "dbo.sync", 1, 1),
        ("shop", "dbo.wait", 2, 1),
        ("shop", "dbo.sync", 2, 2),
    ]
    with pytest.raises(ValueError, match="bad_scope"):
        run_report(for_keywords=["sync"], scope="everything")


def test_flat_pooled_report_deduplicates_name_and_text_hits_separately(
    spark, snapshot_of
):
    snapshot = snapshot_of(
        catalog_databases=SHOP["catalog_databases"],
        catalog_schemas=SHOP["catalog_schemas"],
        catalog_objects=[("shop", n, 1, 0, "unlock", "P ", None) for n in (1, 2)],
        catalog_definitions=[("shop", n, 1, "lock") for n in (1, 2)],
    )
    options = {"for_keywords": ["lock"], "scope": "both", "databases": "shop"}
    report_df = all_jobs()["flat_pooled_report"](spark, snapshot, **options)
    assert [(row.object_name, row.multiplicity) for row in report_df.collect()] == [
        ("dbo.unlock", 2)
    ]
