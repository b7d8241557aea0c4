"""Tests for flat and detailed search against hand-computed expected results."""

import random

import pytest

from catalogsift import Catalog, search_detailed, search_flat
from catalogsift.plans import searches
from tests.snapshots import CASE_INSENSITIVE_COLLATION, PROCEDURE, SHOP

DEAD_LOCK = ["dead", "lock"]
BROKER_ROWS = "shop/deadlock_msg/4 shop/deadlock_svc/4 shop/deadlock_svc/4"
SHOP_BODIES = "shop/ops.deadlock_report/1 shop/dbo.two_parts/1 shop/dbo.DF_deadlock/1"

# Each case: (search function, keywords, options, expected rows in order, total pooled multiplicity).
CASES = {
    "names by default": (
        search_detailed,
        DEAD_LOCK,
        {},
        "shop/ops.deadlock_report/2 shop/dbo.CK_deadlock/2 shop/deadlock_count/3"
        f" shop/DF_deadlock/2 {BROKER_ROWS}",
        13,
    ),
    "system tables on request": (
        search_detailed,
        DEAD_LOCK,
        {"include_system": True},
        "shop/ops.deadlock_report/2 shop/dbo.CK_deadlock/2 shop/deadlock_count/3"
        f" shop/DF_deadlock/2 shop/dbo.sysdeadlock/2 shop/deadlock_flag/3 {BROKER_ROWS}",
        15,
    ),
    "fragments add up": (
        search_detailed,
        DEAD_LOCK,
        {"scope": "body"},
        f"{SHOP_BODIES} strict/dbo.DeadLock/1",
        4,
    ),
    "type outranks score, and flags outrank names": (
        search_detailed,
        DEAD_LOCK,
        {"scope": "body", "match": "any"},
        "audit/dbo.sync/1 shop/ops.deadlock_report/1 shop/dbo.wait/1 shop/dbo.sync/1"
        " shop/dbo.dead_letters/1 shop/dbo.two_parts/1 shop/dbo.split_word/1"
        " shop/dbo.DF_deadlock/1 strict/dbo.DeadLock/1",
        9,
    ),
    "sets never add up in detail": (
        search_detailed,
        ["letters", "lock"],
        {"scope": "both", "databases": "shop"},
        "",
        0,
    ),
    "name and text add up when flat": (
        search_flat,
        ["letters", "lock"],
        {"scope": "both", "databases": "shop"},
        "shop/dbo.dead_letters",
        1,
    ),
    "flat shows columns as paths": (
        search_flat,
        DEAD_LOCK,
        {"scope": "both", "databases": ["shop"]},
        "shop/ops.deadlock_report shop/dbo.dead_letters shop/dbo.two_parts shop/dbo.CK_deadlock"
        " shop/dbo.DF_deadlock shop/dbo.sysdeadlock shop/dbo.sysdeadlock.deadlock_flag"
        " shop/dbo.orders.deadlock_count",
        14,
    ),
    "databases share keywords only when pooled": (
        search_flat,
        DEAD_LOCK,
        {"databases": "shop, audit"},
        "shop/ops.deadlock_report shop/dbo.two_parts shop/dbo.DF_deadlock",
        5,
    ),
    "a hyphen is part of a name": (
        search_flat,
        DEAD_LOCK,
        {"databases": "master, SSISDB, -shop"},
        "SSISDB/dbo.deadlock_s",
        1,
    ),
    "a loose list with a repeat": (
        search_detailed,
        DEAD_LOCK,
        {"scope": "body", "databases": "'shop', [SHOP], master, nosuch"},
        SHOP_BODIES,
        12,
    ),
    "an empty list selects nothing": (
        search_detailed,
        DEAD_LOCK,
        {"scope": "both", "match": "any", "databases": ""},
        "",
        0,
    ),
    "capitals miss text that compares exactly": (
        search_detailed,
        ["Dead"],
        {"scope": "both", "databases": "strict"},
        "strict/dbo.DeadLock/2",
        1,
    ),
    "an underscore needs a character": (
        search_detailed,
        ["dead_"],
        {"scope": "body", "databases": "shop"},
        SHOP_BODIES,
        3,
    ),
    "a percent sign stays within a fragment": (
        search_detailed,
        ["de%lock"],
        {"scope": "body", "databases": "shop"},
        "shop/ops.deadlock_report/1 shop/dbo.DF_deadlock/1",
        2,
    ),
}


def searched(catalog, case, **extra_options):
    search, keywords, options, *_ = CASES[case]
    return search(catalog, keywords, **options, **extra_options).collect()


@pytest.mark.parametrize("case", CASES)
def test_returns_expected_rows_in_order(shop, together, case):
    rows = together(lambda case: searched(shop, case))
    keys = [
        [row[name] for name in ("db", "object_name", "set") if name in row]
        for row in rows
    ]
    assert ["/".join(map(str, key)) for key in keys] == CASES[case][-2].split()


@pytest.mark.parametrize("case", CASES)
def test_pooled_multiplicity(shop, together, case):
    rows = together(lambda case: searched(shop, case, pool_names=True))
    assert sum(row.multiplicity for row in rows) == CASES[case][-1]


def test_ranks_are_global_across_partitions(spark, awkward):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    catalog = Catalog.from_folder(session, awkward)
    rows = search_flat(catalog, ["lock"], all_databases=True, scope="both").collect()

    def get_sort_key(row):
        return (
            [*"P V IF FN".split(), row.type].index(row.type),
            row.type,
            row.object_name.lower(),
        )

    keys = [get_sort_key(row) for row in rows]
    assert len(set(keys)) < len(keys)
    assert keys == sorted(keys)
    assert [row.sort_rank for row in rows] == [keys.index(key) + 1 for key in keys]


@pytest.mark.parametrize(
    ("keywords", "columns"),
    [
        (["DB", "set", "type", "kw_db"], ["kw_DB", "kw_kw_db", "kw_set", "kw_type"]),
        (
            ["a]b", "c:\\tmp", "dbo.orders", "it's"],
            ["a]b", "c:\\tmp", "dbo.orders", "it's"],
        ),
        (["flags", "${x}", "`", "*"], ["${x}", "*", "`", "flags"]),
    ],
)
def test_keyword_columns_handle_reserved_names_and_special_characters(
    catalog_of, keywords, columns
):
    catalog = catalog_of(
        catalog_databases=[("it's ${x}\\", CASE_INSENSITIVE_COLLATION)],
        catalog_schemas=[("it's ${x}\\", 1, "dbo")],
        catalog_objects=[("it's ${x}\\", 1, 1, 0, "routine", *PROCEDURE)],
        catalog_definitions=[("it's ${x}\\", 1, 1, " ".join(keywords))],
    )
    result_df = search_detailed(catalog, keywords, scope="body")
    assert result_df.columns[7:-2] == columns
    assert [row[7:-2] for row in result_df.collect()] == [(1, 1, 1, 1)]


@pytest.mark.parametrize("pool_names", [False, True])
def test_supports_100_keywords(shop, pool_names):
    keywords = [*DEAD_LOCK, *(f"word{number}" for number in range(98))]
    result_df = search_detailed(
        shop, keywords, scope="body", match="any", pool_names=pool_names
    )
    assert len(result_df.columns) == 109
    assert (
        len(result_df.filter("dead = 1 AND lock = 1 AND word7 IS NULL").collect()) == 4
    )


@pytest.mark.parametrize(
    ("count", "pool_names"), [(63, False), (130, True), (5_000, False)]
)
def test_report_sorts_by_flags_for_any_keyword_count(catalog_of, count, pool_names):
    rng = random.Random(count)
    keywords = [f"w{number:04}" for number in range(count)]
    boundary_keywords = [
        word for n, word in enumerate(keywords) if n in (0, 1, 62, 63, 64, count - 1)
    ]
    object_keywords = [
        rng.sample(boundary_keywords, 2) + rng.sample(keywords, n % 3)
        for n in range(40)
    ]
    catalog = catalog_of(
        catalog_databases=[("shop", CASE_INSENSITIVE_COLLATION)],
        catalog_schemas=[("shop", 1, "dbo")],
        catalog_objects=[("shop", n, 1, 0, f"r{n:02}", *PROCEDURE) for n in range(40)],
        catalog_definitions=[
            ("shop", n, 1, " ".join(words)) for n, words in enumerate(object_keywords)
        ],
    )
    result_df = search_flat(
        catalog, keywords, "shop", match="any", pool_names=pool_names, ranked=True
    )
    expected = [
        ([word in words for word in keywords], f"dbo.r{n:02}")
        for n, words in enumerate(object_keywords)
    ]
    assert [
        ([flag == 1 for flag in row[4 : 4 + count]], row[1])
        for row in result_df.collect()
    ] == sorted(expected, key=lambda row: (-sum(row[0]), *row))


def test_name_search_does_not_read_definitions(shop):
    tables_read = []
    search_detailed(
        Catalog(lambda name: tables_read.append(name) or shop.table(name)), DEAD_LOCK
    )
    assert "catalog_objects" in tables_read
    assert "catalog_definitions" not in tables_read


@pytest.mark.parametrize("search", [search_flat, search_detailed])
@pytest.mark.parametrize(
    "keywords", [None, [], [""], ["dead", None], ["Dead", "dead"], ["x" * 129], "dead"]
)
def test_invalid_keywords_are_rejected(shop, search, keywords):
    with pytest.raises(ValueError, match="keyword"):
        search(shop, keywords, "shop")


@pytest.mark.parametrize(
    ("search", "options"),
    [
        (search_flat, {"databases": "shop", "scope": "names"}),
        (search_flat, {"databases": "shop", "match": "ALL"}),
        (search_flat, {"databases": "shop", "all_databases": True}),
        (search_flat, {"databases": []}),
        (search_flat, {"databases": ""}),
        (search_flat, {}),
        (search_detailed, {"scope": "columns"}),
        (search_detailed, {"match": None}),
        (search_detailed, {"include_system": "yes"}),
    ],
)
def test_invalid_options_are_rejected(shop, search, options):
    with pytest.raises(ValueError):
        search(shop, DEAD_LOCK, **options)


def test_pooled_reports_can_be_ranked(spark, snapshot_of):
    snapshot = snapshot_of(**SHOP)
    flat_df = searches.search_flat_pooled(
        spark, snapshot, databases="shop, audit", scope="body", ranked=True
    )
    assert [
        (row.object_name, row.multiplicity, row.sort_rank) for row in flat_df.collect()
    ] == [
        ("dbo.sync", 1, 1),
        ("dbo.sync", 1, 1),
        ("ops.deadlock_report", 1, 3),
        ("dbo.two_parts", 1, 4),
        ("dbo.DF_deadlock", 1, 5),
    ]
    detailed_df = searches.search_detailed_pooled(
        spark,
        snapshot,
        databases="shop",
        scope="both",
        include_system=True,
        ranked=True,
    )
    assert [row.object_name for row in detailed_df.collect()] == [
        *["ops.deadlock_report"] * 2,
        *"dbo.two_parts dbo.CK_deadlock dbo.DF_deadlock deadlock_count DF_deadlock".split(),
        *"dbo.sysdeadlock deadlock_flag deadlock_msg deadlock_svc deadlock_svc".split(),
    ]
