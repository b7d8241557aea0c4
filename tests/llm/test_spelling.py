"""Test trie node IDs and spelling groups against a brute-force comparison of all words."""

import random

import pytest
from pyspark.sql import functions as F

from catalogsift.llm.spelling import count_words, group_spellings, extract_words
from catalogsift.llm.tries import with_trie_paths
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_DOCUMENTS, bag, create_documents_df

VOCABULARY_SCHEMA = "word string, n long"


def random_words(count, alphabet):
    rng = random.Random(count)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(count)}
    )


def test_node_ids_map_one_to_one_to_prefixes_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "11")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    words = random_words(150, "ab\uffff😀") + [
        "common" + word for word in random_words(400, "ab")
    ]
    words_df = session.createDataFrame(zip(words), "word string")
    paths_df = with_trie_paths(words_df, F.col("word"), "path")
    nodes = {
        (word[:depth], node_id)
        for word, path in paths_df.collect()
        for depth, node_id in enumerate(path)
    }
    prefixes = {word[:depth] for word in words for depth in range(len(word) + 1)}
    assert len(nodes) == len(prefixes) == len({node_id for _, node_id in nodes})
    assert len({node_id >> 38 for _, node_id in nodes}) > 5


def test_spelling_groups_match_brute_force(spark):
    rng = random.Random(1)
    counts = {
        word: rng.choice([1, 1, 5, 6, 25, 130]) for word in random_words(500, "aabé😀")
    }
    counts |= {"x" * length: 5**length for length in range(7, 20)}
    rows = [*counts.items(), ("x" * 19, 1), (None, 9), ("unused", None), ("unseen", 0)]
    counts["x" * 19] += 1
    conflicting_columns = dict.fromkeys(
        ["id", "form", "root", "slice", "trie_key"], F.lit("clash")
    )
    groups_df = group_spellings(
        spark.createDataFrame(rows, VOCABULARY_SCHEMA).withColumns(conflicting_columns)
    )
    assert bag(groups_df) == brute_force.find_spelling_groups(counts)
    assert {row.root for row in groups_df.collect() if "x" in row.word} == {"x" * 19}


def test_grouping_scales_to_very_long_words(spark):
    long_word = "ab" * 30_000
    groups_df = group_spellings(
        spark.createDataFrame([(long_word, 50), (long_word[1:], 10)], VOCABULARY_SCHEMA)
    )
    assert set(bag(groups_df)) == {
        (long_word, None, long_word, 50, 1, None),
        (long_word[1:], long_word, long_word, 10, 1, 50),
    }


def test_words_are_counted_over_all_rows(spark):
    rows = [
        (1, "Straße STRAßE, École×2 short"),
        (None, "strasse-straße"),
        (None, "strasse-straße"),
    ]
    documents_df = create_documents_df(
        spark, rows + EDGE_CASE_DOCUMENTS[:4], "word", "n"
    )
    assert dict(count_words(extract_words(documents_df), min_uses=1).collect()) == {
        "straße": 4,
        "strasse": 2,
        "École×": 1,
    }
    assert dict(count_words(extract_words(documents_df, 6), min_uses=3).collect()) == {
        "straße": 4
    }


def test_empty_vocabulary_returns_no_rows_and_invalid_dominance_raises(spark):
    empty_df = count_words(extract_words(create_documents_df(spark, [])))
    assert group_spellings(empty_df).collect() == []
    with pytest.raises(ValueError, match="more common"):
        group_spellings(empty_df, dominance=1)
