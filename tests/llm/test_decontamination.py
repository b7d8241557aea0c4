"""Tests for the positional index and benchmark decontamination against brute-force references."""

import random
from collections import Counter

import pytest

from catalogsift.llm import phrase_index
from catalogsift.llm.decontamination import drop_contaminated, find_contamination
from catalogsift.llm.phrase_index import PhraseIndex
from tests.llm import brute_force
from tests.llm.samples import (
    LONG_DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    bag,
    create_documents_df,
    generate_prose,
)
from tests.measuring import measure_bytes_read, get_parquet_size

BENCHMARK_SCHEMA = "item_id long, text string"


def run_contamination_check(spark, rows, items):
    index = PhraseIndex.build(
        create_documents_df(spark, rows, "doc", "term", "key", "position")
    )
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, row.contaminated, tuple(row["items"]))
        for row in find_contamination(
            index, spark.createDataFrame(items, BENCHMARK_SCHEMA)
        ).collect()
    )


def test_contamination_matches_brute_force(spark):
    item_words = generate_prose(1, 30).split()
    suffix = " ".join(LONG_DOCUMENTS[0][1].split()[-10:])
    items = [
        (2, " ".join(item_words)),
        (10, " ".join(item_words[5:17])),
        (3, "Short, Item!"),
        (4, suffix),
    ]
    items += [
        (3, "short item"),
        (5, "ha " * 12),
        (None, "one"),
        (6, None),
        (7, "?!"),
        (8, "É x"),
    ]
    texts = [
        f"{generate_prose(2, 60)} {' '.join(item_words)} {generate_prose(3, 5)}",
        "_".join(item_words[3:13]).replace("a", "A"),
        " ".join(item_words[3:12]),
        " ".join([*item_words[:10], "other", *item_words[11:]]),
        "a short item, a short\nitem, and shorter item",
        "ha " * 9,
        "ha " * 200,
        "é x É X",
    ]
    rows = [
        *enumerate(texts),
        (0, "clean"),
        (None, texts[0]),
        *EDGE_CASE_DOCUMENTS,
        *LONG_DOCUMENTS,
    ]
    assert run_contamination_check(
        spark, rows, items
    ) == brute_force.compute_contamination(rows, items)


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "one")]), (EDGE_CASE_DOCUMENTS, [])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    assert run_contamination_check(
        spark, rows, items
    ) == brute_force.compute_contamination(rows, items)


def test_stored_index_finds_exact_and_proximity_matches(spark, tmp_path):
    rng = random.Random(0)
    texts = [rng.choices("abcde", k=150) for _ in range(6)]
    for words in texts:
        words[rng.randrange(3) :: 10] = ["rare"] * 15
    phrases = [
        ["a", "rare", "b"],
        ["rare"],
        ["c", "d", "rare", "e"],
        ["rare", "absent"],
    ]
    phrases += [["a", "a"], ["b", "a", "b", "a"]]
    PhraseIndex.build(
        create_documents_df(spark, list(enumerate(map(" ".join, texts)))),
        f"{tmp_path}/i",
    )
    index = PhraseIndex.open(spark, f"{tmp_path}/i")
    queries_df = spark.createDataFrame(
        list(enumerate(phrases)), "phrase long, terms array<string>"
    )
    matches_df = index.search(queries_df, slop=2).join(index.documents, "doc")

    expected = Counter()
    for doc_id, words in enumerate(texts):
        for phrase_id, terms in enumerate(phrases):
            for start, exact in brute_force.find_phrase_starts(words, terms, slop=2):
                expected[doc_id, phrase_id, start, exact] += 1
    assert bag(matches_df, "key.doc_id", "phrase", "start", "exact") == expected
    assert {(phrase_id, exact) for _, phrase_id, _, exact in expected} >= {
        (0, True),
        (0, False),
    }


@pytest.mark.parametrize("common", ["a b c h i j", "d e f g"])
def test_proximity_match_is_independent_of_other_documents(spark, common):
    texts = ["a b c x x d e f g x x h i j", "a b c x d e f g x h i j", f"{common} " * 9]
    benchmark_df = spark.createDataFrame([(7, "a b c d e f g h i j")], BENCHMARK_SCHEMA)
    index = PhraseIndex.build(create_documents_df(spark, list(enumerate(texts))))
    results = find_contamination(index, benchmark_df).orderBy("doc_id").collect()
    assert [row.near_items for row in results] == [[], [7], []]


def test_single_phrase_query_reads_small_fraction_of_stored_index(metered, tmp_path):
    text_expr = "array_join(transform(sequence(1, 1000), n -> pmod(hash(id, n), 3000)), ' ') AS text"
    documents_df = metered.range(0, 2000, 1, 1).selectExpr("id AS doc_id", text_expr)
    index = PhraseIndex.build(documents_df, str(tmp_path))
    terms = documents_df.first().text.split()[5:9]
    queries_df = metered.createDataFrame(
        [(1, terms)], "phrase long, terms array<string>"
    )
    matches, bytes_read = measure_bytes_read(
        metered, lambda: index.search(queries_df).collect()
    )
    assert [(row.doc, row.start) for row in matches] == [(0, 5)]
    assert bytes_read < 0.2 * get_parquet_size(tmp_path)


@pytest.mark.parametrize(("parts", "is_shuffled"), [(3, False), (8, True)])
def test_large_partition_is_split_into_segments(
    spark, tmp_path, monkeypatch, parts, is_shuffled
):
    rows = [(i, generate_prose(i, 40)) for i in range(400)]
    rows += [(i, generate_prose(0, 40)) for i in range(400)]
    rows += [(None, generate_prose(i, 40)) for i in range(400)]
    rows += [(1, None), (1, None), (2, ""), (None, None), (3, "?!")]
    create_documents_df(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/documents")
    documents_df = spark.read.parquet(f"{tmp_path}/documents")
    unsplit_index = PhraseIndex.build(documents_df)

    total_bytes = sum(len((text or "").encode()) for _, text in rows)
    monkeypatch.setattr(phrase_index, "MAX_SEGMENT_BYTES", total_bytes // parts + 1)
    split_index = PhraseIndex.build(documents_df, f"{tmp_path}/index")
    postings_df = spark.read.parquet(f"{tmp_path}/index/postings")
    segment_sizes = [
        count
        for _, count in postings_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert (
        len(segment_sizes) == parts
        and max(segment_sizes) < 1.25 * sum(segment_sizes) / parts
    )
    plan = (
        phrase_index._split_large_partitions(documents_df)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert ("Exchange" in plan.toString()) == is_shuffled

    def collect_entries(index):
        joined_df = index.documents.join(index.postings, "doc", "left")
        return bag(joined_df, "key", "n_words", "term", "position")

    assert collect_entries(split_index) == collect_entries(unsplit_index)
    assert bag(split_index.lexicon, "term", "count") == bag(
        unsplit_index.lexicon, "term", "count"
    )


def test_drops_only_rows_with_exact_matches(spark):
    item_words = generate_prose(1, 12).split()
    reworded = " ".join([*item_words[:6], "really", *item_words[6:]])
    clean_rows = [
        (2, reworded),
        (1, "another text with the same id"),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows = [(1, " ".join(item_words)), (None, " ".join(item_words)), *clean_rows]
    documents_df = create_documents_df(spark, rows, "key", "row", "contaminated")
    benchmark_df = spark.createDataFrame([(7, " ".join(item_words))], BENCHMARK_SCHEMA)
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.dtypes == documents_df.dtypes and bag(
        clean_df, "doc_id", "text"
    ) == Counter(clean_rows)
    near_matches_df = find_contamination(
        PhraseIndex.build(documents_df), benchmark_df
    ).filter("size(near_items) > 0")
    assert [(row.doc_id, row.near_items) for row in near_matches_df.collect()] == [
        (2, [7])
    ]
