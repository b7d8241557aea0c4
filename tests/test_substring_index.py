"""The substring index matches full-scan results and reads far less data for a rare keyword."""

import random
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from catalogsift import Catalog
from catalogsift.concurrency import run_concurrently
from catalogsift.functions.collation import EXACT, IGNORE_ACCENTS, IGNORE_CASE
from catalogsift.functions.grams import pattern_grams, build_posting_lists
from catalogsift.operators import screens
from catalogsift.operators.databases import database_scope
from catalogsift.operators.hits import text_hits
from catalogsift.operators.matching import KeywordList, keyword_list
from catalogsift.operators.substring_index import SubstringIndex
from catalogsift.plans.indexes import substring_index_search
from tests.measuring import measure_bytes_read, get_parquet_size
from tests.snapshots import (
    BINARY_COLLATION,
    ACCENT_INSENSITIVE_COLLATION,
    CASE_INSENSITIVE_COLLATION,
    SHOP,
    make_change_row,
)
from tests.test_matching import holds
from tests.test_search import CASES, searched

COLLATIONS = {
    EXACT: BINARY_COLLATION,
    IGNORE_CASE: CASE_INSENSITIVE_COLLATION,
    IGNORE_ACCENTS: ACCENT_INSENSITIVE_COLLATION,
}


def build_substring_index(spark, definitions_df, base_dir):
    index = SubstringIndex(spark, f"{base_dir}/an [index]")
    index.build(definitions_df)
    return index


@pytest.fixture(scope="module")
def shop_index(spark, shop, tmp_path_factory):
    return build_substring_index(
        spark, shop.definitions, tmp_path_factory.mktemp("index")
    )


def test_posting_lists_contain_exactly_the_matching_fragments(spark):
    rng = random.Random(0)
    texts = {
        n: "".join(rng.choices("ab🔒\n", k=n % 7)) for n in [*range(4050, 4150), 2**40]
    }
    fragments_df = spark.createDataFrame(
        texts.items(), "fragment long, folded string"
    ).coalesce(2)
    posting_lists = defaultdict(set)
    for gram, segment, size, slots in build_posting_lists(fragments_df).collect():
        assert slots == sorted(set(slots)) and size == len(slots)
        posting_lists[gram] |= {segment + slot for slot in slots}

    substrings = {
        text[start : start + n]
        for text in texts.values()
        for start in range(7)
        for n in range(4)
    }
    substrings_df = spark.createDataFrame(zip(substrings), "piece string")
    assert posting_lists == {
        gram: {fragment_id for fragment_id, text in texts.items() if substring in text}
        for substring, (gram,) in substrings_df.select(
            "piece", pattern_grams("piece")
        ).collect()
    }


def test_random_patterns_under_every_collation(spark, catalog_of, tmp_path):
    rng = random.Random(2)

    def generate_strings(count, max_length, alphabet):
        lengths = (rng.randint(1, max_length) for _ in range(count))
        return {"".join(rng.choices(alphabet, k=length)) for length in lengths}

    alphabet = "aaeeAEéÉ\u0301 \n\0\\.Яя🔒\U00020061%_"
    texts = [*sorted(generate_strings(120, 30, alphabet)), None, "", "\u0301"]
    keywords = generate_strings(80, 6, alphabet + "%_") | {
        "%",
        "_",
        "%_%_",
        "\u0301",
        "a\0",
        "absent",
    }
    fragments = [(n // 3, n % 3, text) for n, text in enumerate(texts)]
    rows = [(f"db{rule}", *fragment) for rule in COLLATIONS for fragment in fragments]
    catalog = catalog_of(
        catalog_databases=[(f"db{rule}", name) for rule, name in COLLATIONS.items()],
        catalog_definitions=rows + rows[::5],
    )
    expected_seqs = defaultdict(list)
    for db, object_id, seq, text in rows:
        for keyword in keywords:
            if holds(text and text.lower(), keyword, int(db[-1])):
                expected_seqs[db, object_id, keyword].append(seq)

    index = build_substring_index(spark, catalog.definitions, tmp_path)
    databases = database_scope(catalog.databases)
    # Search rare keywords separately: one that matches every text would fetch their candidates too.
    rare_keywords = {
        word for word in keywords if sum(key[2] == word for key in expected_seqs) < 6
    }
    for words in (rare_keywords, keywords - rare_keywords):
        actual = index.search(databases, KeywordList(words)).collect()
        expected = [
            (*key, len(seqs), min(seqs))
            for key, seqs in expected_seqs.items()
            if key[2] in words
        ]
        assert expected and sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize(
    ("keyword", "objects"),
    [
        ("ck_i", {3}),
        ("> ", {7}),
        ("(", {6, 7}),
        ("DÉAD%again", {5}),
        ("nowhere", set()),
    ],
)
def test_fetches_only_fragments_with_matching_ngrams(
    shop_index, together, keyword, objects
):
    def fetch_fragments(keyword, objects):
        return shop_index.fragments(keyword_list([keyword])).collect()

    assert {row.object_id for row in together(fetch_fragments)} == objects


@pytest.fixture(scope="module")
def narrowed(spark, shop, shop_index):
    """Return the shop catalog prefiltered by the index for each case's keywords."""
    keys = {" ".join(keywords) for _, keywords, *_ in CASES.values()}
    return run_concurrently(
        spark, lambda key: shop_index.narrow(shop, keyword_list(key.split())), keys
    )


@pytest.mark.parametrize("case", CASES)
def test_indexed_search_matches_full_scan(shop, narrowed, together, case):
    def run_both_searches(case):
        return searched(narrowed[" ".join(CASES[case][1])], case), searched(shop, case)

    index_rows, scan_rows = together(run_both_searches)
    assert sorted(index_rows, key=str) == sorted(scan_rows, key=str)


def test_rare_keyword_search_reads_small_fraction_of_index(
    metered, data_folder, tmp_path
):
    catalog = Catalog.from_folder(metered, str(data_folder / "sf0.1"))
    index = build_substring_index(metered, catalog.definitions, tmp_path)
    databases = database_scope(catalog.databases)
    keywords = keyword_list(["tx0_purge%token"])
    index_rows, bytes_read = measure_bytes_read(
        metered, lambda: index.search(databases, keywords).collect()
    )
    scan_rows = text_hits(catalog.definitions, databases, keywords).collect()
    assert index_rows and sorted(row[:3] for row in index_rows) == sorted(
        map(tuple, scan_rows)
    )
    assert bytes_read < 0.1 * get_parquet_size(tmp_path)


def test_coarse_range_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(screens, "MAX_CELLS", 5)
    monkeypatch.setattr(screens, "MAX_RANGES", 3)
    target_ids = {-40, 0, 1, 15, 16, 700, 701, 702, 4095}
    range_filter = screens.RangeFilter(
        spark.createDataFrame(zip(target_ids), "id long")
    )
    candidate_ids = {
        row_id
        for (row_id,) in range_filter.restrict(spark.range(-99, 5000), "id").collect()
    }
    assert target_ids <= candidate_ids and len(candidate_ids) == 5 * 16


def test_index_reuse_reads_latest_successful_build(spark, snapshot_of, tmp_path):
    def search_object_ids(snapshot, **options):
        result_df = substring_index_search(
            spark, snapshot, output=str(tmp_path), **options
        )
        return {row.object_id for row in result_df.collect()}

    new_snapshot = snapshot_of(
        **SHOP | {"catalog_definitions": [("shop", 77, 1, "dead again")]}
    )
    with pytest.raises(ValueError, match="nothing has been built"):
        search_object_ids(new_snapshot, reuse=True)
    index = SubstringIndex(spark, str(tmp_path))
    definitions_df = Catalog.from_folder(spark, snapshot_of(**SHOP)).definitions
    index.build(definitions_df)
    with pytest.raises(PySparkException, match="stopped"):
        index.build(
            definitions_df.withColumn("text", F.raise_error("stopped").cast("string"))
        )
    assert search_object_ids(new_snapshot, reuse=True, ask=["again"]) == {5}
    assert search_object_ids(new_snapshot, ask=["again"]) == {77}
    assert index.builds.replaced() == [f"{tmp_path}/build-000001"]


def test_incremental_updates_do_not_rewrite_base_index(
    spark, shop, catalog_of, tmp_path
):
    changes = [
        make_change_row(1, 2, "DROP", None, 5),
        make_change_row(2, 50, "CREATE", "x" * 4_000 + "dead", 5),
    ]
    index = build_substring_index(
        spark, shop.definitions.filter("db = 'shop'"), tmp_path
    )
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    index.follow(catalog_of(object_changes=changes[:1]).table("object_changes"))
    changes += [
        make_change_row(3, 2, "ALTER", "dead, but older", 4),
        make_change_row(4, 5, "ALTER", "mended", 6),
        *changes,
    ]
    index.follow(catalog_of(object_changes=changes).table("object_changes"))

    fragments = index.fragments(keyword_list(["dead"])).collect()
    assert sorted((row.object_id, row.seq) for row in fragments) == [
        (6, 1),
        (10, 1),
        (50, 2),
    ]
    assert mtimes_before == {path: path.stat().st_mtime_ns for path in mtimes_before}
