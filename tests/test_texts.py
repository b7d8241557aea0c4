"""Tests that full-text analyses return the same results regardless of fragment boundaries."""

import random
import re

import pytest
from pyspark.sql import functions as F

from catalogsift.functions.text import IDENTIFIER_CHARS, extract_runs
from catalogsift.functions.tokenizer import LINE_END, Tokenizer
from catalogsift.operators import occurrences, texts
from catalogsift.operators.combined_search import fuzzy_search_names
from catalogsift.operators.databases import database_scope
from catalogsift.operators.seams import whole_text_hits
from catalogsift.operators.texts import Passages, split_into_fragments, whole_texts
from catalogsift.operators.words import WordIndex, bm25_scores, rename_identifier
from tests.snapshots import CASE_INSENSITIVE_COLLATION, cut

WORDS = ["ab", "AB", "aba", "b a", "go", " ", "\n", "é", "🔒" * 9, "x" * 70]


@pytest.fixture(scope="module")
def sources():
    rng = random.Random(5)
    return ["".join(rng.choices(WORDS, k=rng.randint(1, 40))) for _ in range(60)]


@pytest.fixture(params=[256, 2], ids=["undivided", "divided"])
def catalog(request, catalog_of, monkeypatch, sources):
    """Build a catalog with each source in databases ``one`` and ``two``, fragmented differently."""
    monkeypatch.setattr(texts, "BLOCK_FRAGMENTS", request.param)
    monkeypatch.setattr(texts, "FRAGMENT_CHARS", 16)
    rng = random.Random(6)
    return catalog_of(
        catalog_databases=[
            ("one", CASE_INSENSITIVE_COLLATION),
            ("two", CASE_INSENSITIVE_COLLATION),
        ],
        catalog_definitions=[
            (db, object_id, seq, fragment)
            for db, max_length in (("one", 12), ("two", 150))
            for object_id, source in enumerate(sources)
            for seq, fragment in enumerate(cut(source, rng, max_length), 1)
        ],
    )


def replicate_across_databases(rows):
    return sorted((db, *row) for row in rows for db in ("one", "two"))


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_passages_reassemble_to_source_and_end_at_delimiter(catalog, sources):
    passages_by_object = {}
    for row in (
        Passages(catalog.definitions, breaks="\n").rows.orderBy("passage").collect()
    ):
        passages_by_object.setdefault((row.db, row.object_id), []).append(row.text)
    reassembled = sorted(
        (*key, "".join(parts)) for key, parts in passages_by_object.items()
    )
    assert reassembled == replicate_across_databases(enumerate(sources))
    assert all(
        part.endswith("\n")
        for parts in passages_by_object.values()
        for part in parts[:-1]
    )


def test_digests_match_if_and_only_if_texts_match(catalog, sources):
    rows = Passages(catalog.definitions).digests().collect()
    text_digest_pairs = {(sources[row.object_id], row.digest) for row in rows}
    assert (
        len(text_digest_pairs) == len(set(sources)) == len({row.digest for row in rows})
    )


def test_keywords_with_spaces_or_overlaps_are_counted_left_to_right(catalog, sources):
    keywords = ["aba", "B A", "go\n"]
    expected = [
        (object_id, keyword, count)
        for object_id, source in enumerate(sources)
        for keyword in keywords
        if (count := source.lower().count(keyword.lower()))
    ]
    counts_df = occurrences.occurrence_counts(catalog.definitions, keywords)
    assert collect_sorted_rows(counts_df) == replicate_across_databases(expected)


def test_wildcards_match_across_any_number_of_fragments(catalog, sources):
    patterns = {"go%é%aba": "go.*é.*aba", "b__go": "b..go", "🔒_b": "🔒.b"}
    expected = [
        (object_id, keyword)
        for object_id, source in enumerate(sources)
        for keyword, regex in patterns.items()
        if re.search(regex, source.lower(), re.DOTALL)
    ]
    hits_df = whole_text_hits(
        catalog.definitions, database_scope(catalog.databases), patterns
    )
    assert collect_sorted_rows(hits_df.drop("cut_only")) == replicate_across_databases(
        expected
    )


def test_proximity_search_handles_keywords_of_different_lengths(catalog, sources):
    def find_spans(text, word):
        return [
            (pos, pos + len(word))
            for pos in range(len(text))
            if text.startswith(word, pos)
        ]

    expected = []
    for object_id, source in enumerate(map(str.lower, sources)):
        pairs = (
            (a, b) for a in find_spans(source, "aba") for b in find_spans(source, "go")
        )
        gaps = [gap for a, b in pairs if 0 <= (gap := max(a, b)[0] - min(a, b)[1]) <= 9]
        expected += [(object_id, len(gaps), min(gaps))] if gaps else []
    result_df = occurrences.proximity_search(
        catalog.definitions, "aba", "go", max_gap=9
    )
    assert collect_sorted_rows(result_df) == replicate_across_databases(expected)


def test_tokenizer_counts_match_native_spark_explode(spark):
    rng = random.Random(9)
    alphabet = "aAb1_ \n\t.[é\u0301²Ⅳ٣Яİ𐐀🔒\u00a0"
    samples = ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(300)]
    df = spark.createDataFrame(
        enumerate([*samples, None, "ΟΔΟΣ"]), "id int, text string"
    )
    counts_df = df.select("id", F.inline(Tokenizer(IDENTIFIER_CHARS).counts("text")))
    tokens_df = df.select(
        "id", F.explode(extract_runs(F.lower("text"), IDENTIFIER_CHARS))
    )
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        tokens_df.groupBy(tokens_df.columns).count()
    )


def test_bigrams_do_not_cross_line_boundaries(spark):
    df = spark.createDataFrame(
        [("a, b\n\nA b",), (None,), ("?",), ("b",)], "text string"
    )
    assert collect_sorted_rows(Tokenizer(IDENTIFIER_CHARS).neighbours(df)) == [
        (LINE_END, "a", 2),
        (LINE_END, "b", 1),
        ("a", "b", 2),
        ("b", LINE_END, 3),
    ]


def test_split_and_reassemble_round_trip(spark):
    originals = [None, "", "a" * 4_000, "🔒\r\n" * 3_000]
    rows = [("db", object_id, text) for object_id, text in enumerate(originals)]
    texts_df = spark.createDataFrame(rows, "db string, object_id bigint, text string")
    reassembled = (
        whole_texts(split_into_fragments(texts_df)).orderBy("object_id").collect()
    )
    assert [row.text for row in reassembled] == originals
    assert [row.fragments for row in reassembled] == [1, 1, 1, 3]
    assert [row.complete for row in reassembled] == [False, True, True, True]


def test_rename_replaces_whole_identifiers_only(catalog_of):
    fragments = ["exec [LO", "G_it]; log_its élog_it 𐐀log_it 'log_it'\r\n"]
    catalog = catalog_of(
        catalog_definitions=[("db", 1, *row) for row in enumerate(fragments, 1)]
    )
    (row,) = rename_identifier(catalog.definitions, "log_it", "$1\\x").collect()
    assert row.text == "exec [$1\\x]; log_its élog_it 𐐀log_it '$1\\x'\r\n"
    assert row.replacements == 2


def test_word_index_rebuild_overwrites_and_lookup_reads_only_index_files(
    spark, shop, tmp_path
):
    WordIndex(spark, tmp_path).build(shop.definitions)
    WordIndex(spark, tmp_path).build(shop.definitions.filter("db = 'shop'"))
    result_df = WordIndex(spark, tmp_path).lookup(["DEAD", "nowhere"])
    assert collect_sorted_rows(result_df) == [
        ("dead", "shop", object_id, 1) for object_id in (4, 5, 10)
    ]
    assert all(str(tmp_path) in file for file in result_df.inputFiles())


def test_word_index_shard_count_scales_with_input_size(
    spark, catalog_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "catalogsift.operators.words.INDEX_SHARD_BYTES", 400, raising=False
    )
    rows = [("shop", n, 1, f"lock word{n:04}") for n in range(1200)]
    index = WordIndex(spark, tmp_path)
    index.build(catalog_of(catalog_definitions=rows).definitions)
    shards_df = index.entries().select(F.input_file_name().alias("file"))
    shard_sizes = [row["count"] for row in shards_df.groupBy("file").count().collect()]
    assert sum(shard_sizes) == 2400 and max(shard_sizes) < 120
    assert index.lookup(["lock"]).count() == 1200


def test_unmatched_terms_do_not_affect_bm25_scores(shop):
    terms = ["dead", "LOCK", *("z" * length for length in range(1, 40))]
    expected = collect_sorted_rows(bm25_scores(shop.definitions, ["dead", "lock"]))
    assert (
        expected
        and collect_sorted_rows(bm25_scores(shop.definitions, terms)) == expected
    )


def test_fuzzy_search_reports_edit_distance_for_each_typo_type(catalog_of):
    distances = {
        "my_DeadLock": 0,
        "dedlock": 1,
        "dead_lock": 1,
        "déadlock": 1,
        "daedlock": 2,
    }
    distances |= {"adlock": 2, "d🔒adl🔒ck": 2}
    names = [*distances, "lock", "dxxxlock", ""]
    catalog = catalog_of(catalog_columns=[("db", 1, name) for name in names])
    assert {
        row.name: row.edits for row in fuzzy_search_names(catalog, "deadlock").collect()
    } == distances
