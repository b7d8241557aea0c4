"""Tests that where-used and keyword dictionary searches of any size match substring search."""

import random

from pyspark.sql import functions as F

from catalogsift.operators import screens, where_used
from catalogsift.operators.databases import database_scope
from catalogsift.operators.hits import text_hits
from catalogsift.operators.matching import keyword_table
from catalogsift.plans.indexes import name_dictionary_search
from catalogsift.plans.indexes_sql import NAME_DICTIONARY_SEARCH
from tests.comparing import assert_same_result, run_sql
from tests.snapshots import (
    BINARY_COLLATION,
    ACCENT_INSENSITIVE_COLLATION,
    CASE_INSENSITIVE_COLLATION,
    PROCEDURE,
)
from tests.test_plan_shapes import get_shuffled_columns


def test_names_match_literally_using_definition_collation(spark, snapshot_of, tmp_path):
    snapshot = snapshot_of(
        catalog_databases=[
            ("plain", ACCENT_INSENSITIVE_COLLATION),
            ("strict", BINARY_COLLATION),
            ("off", None),
        ],
        catalog_objects=[
            *[("strict", 1, 9, 0, "Dépôt", *PROCEDURE)] * 2,
            ("strict", 2, 9, 0, "", *PROCEDURE),
            ("off", 1, 1, 0, "create", *PROCEDURE),
        ],
        catalog_columns=[
            ("plain", 8, name) for name in ("a_b", "100%", " id", "ID", "cut")
        ],
        catalog_definitions=[
            *[("strict", 1, 1, "create DÉPÔT -- a-b, 100 valid cu")] * 2,
            ("strict", 1, 2, "t depot"),
            ("strict", 2, 1, "depot a_b"),
            ("plain", 1, 1, "'mydepots' 100% id"),
            ("plain", 2, 1, None),
            ("off", 1, 1, "dépôt"),
        ],
    )
    counts_df = name_dictionary_search(spark, snapshot, output=str(tmp_path))
    assert sorted(map(tuple, counts_df.collect())) == [
        (" id", 1, 1, 1),
        ("100%", 1, 1, 1),
        ("a_b", 1, 1, 1),
        ("cut", 0, 0, 0),
        ("dépôt", 2, 2, 1),
        ("id", 2, 2, 2),
    ]
    output_rows = spark.read.parquet(str(tmp_path)).filter("name = 'dépôt'").collect()
    assert sorted((row.db, row.object_id) for row in output_rows) == [
        ("plain", 1),
        ("strict", 1),
    ]


def test_saturated_prefilter_does_not_change_results(spark, awkward, monkeypatch):
    monkeypatch.setattr(screens, "HASH_CELLS", 1)
    result_df = name_dictionary_search(spark, awkward)
    assert_same_result(result_df, run_sql(awkward, NAME_DICTIONARY_SEARCH))


def test_matches_500k_keywords_without_shuffling_text(spark, catalog_of, capsys):
    rng = random.Random(0)
    documents = [[rng.randrange(700_000) for _ in range(10)] for _ in range(200)]
    catalog = catalog_of(
        catalog_databases=[("shop", CASE_INSENSITIVE_COLLATION)],
        catalog_definitions=[
            ("shop", n, 1, " ".join(f"K{token_id}-x" for token_id in doc))
            for n, doc in enumerate(documents)
        ],
    )
    keyword_col = F.expr("concat('k', id, if(id % 100 = 0, '_x', '')) AS keyword")
    keywords = keyword_table(spark.range(500_000).select(keyword_col))
    hits_df = text_hits(
        catalog.definitions, database_scope(catalog.databases), keywords
    )

    expected = set()
    for n, doc in enumerate(documents):
        for token_id in doc:
            prefixes = (int(str(token_id)[:length]) for length in range(1, 7))
            expected |= {
                ("shop", n, f"k{prefix}")
                for prefix in prefixes
                if prefix % 100 and prefix < 500_000
            }
            if token_id in range(0, 500_000, 100):
                expected.add(("shop", n, f"k{token_id}_x"))
    hits_df.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count(") ArrowEvalPython") == 3
    assert get_shuffled_columns(plan) == {"db", "object_id", "keyword"}
    assert sorted(map(tuple, hits_df.collect())) == sorted(expected)


def test_saturated_prefilter_does_not_emit_every_substring_as_candidate(
    spark, monkeypatch
):
    monkeypatch.setattr(screens, "HASH_CELLS", 1)
    word = "".join(map(chr, range(0x4E00, 0x4E00 + 150)))
    substrings = [
        word[:1],
        word[5:8],
        word[5:21],
        word[5:36],
        word[5:37],
        word[-31:],
        word,
    ]
    names = [(name,) for name in [*substrings, "absent", word[-20:] + "x", ""]]
    vocabulary_df = spark.createDataFrame([(word,)], "word string")
    result_df = where_used._candidates(
        vocabulary_df, spark.createDataFrame(names, "folded string")
    )
    assert sorted(row.folded for row in result_df.collect()) == sorted(substrings)


def test_names_match_within_both_rare_and_common_words(spark, awkward, monkeypatch):
    monkeypatch.setattr(where_used, "MAX_COMMON_WORDS", 5)
    result_df = name_dictionary_search(spark, awkward)
    assert_same_result(result_df, run_sql(awkward, NAME_DICTIONARY_SEARCH))
