"""The models recover known patterns from synthetic data and generalize to held-out labels."""

import random
import re
from collections import Counter, defaultdict
from difflib import get_close_matches
from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow.parquet as pq
import pytest

from catalogsift.plans import learning
from catalogsift.sources.snapshot import read_table
from tests.snapshots import CASE_INSENSITIVE_COLLATION
from tests.word_classes import classes_of


def test_relevance_auc_on_held_out_labels(spark, data_folder):
    snapshot = str(data_folder / "sf0.01")
    predictions_df = learning.hit_relevance_model(spark, snapshot).filter("held_out")
    rows = predictions_df.join(
        read_table(spark, snapshot, "hit_reviews"), "review_id"
    ).collect()
    positive_scores, negative_scores = (
        [row.probability for row in rows if row.relevant is label]
        for label in (True, False)
    )
    roc_auc = (
        np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
    ) / 2
    assert len(positive_scores) + len(negative_scores) >= 200
    assert roc_auc >= 0.8


def test_relevance_is_independent_of_ids_and_held_out_labels(spark, snapshot_of):
    texts = ["select 1 -- blocked", "update t with (lock)"]
    definitions = [("shop", n, 1, texts[n % 2]) for n in range(40)]

    def predict_probabilities(held_out_label):
        labels = [held_out_label if n % 5 == 0 else n % 2 == 1 for n in range(40)] + [
            None
        ]
        reviews = [(n, "shop", n, "lock", label) for n, label in enumerate(labels)]
        snapshot = snapshot_of(catalog_definitions=definitions, hit_reviews=reviews)
        rows = learning.hit_relevance_model(spark, snapshot).collect()
        return [row.probability for row in sorted(rows)]

    scores = predict_probabilities(True)
    assert scores == predict_probabilities(False)
    assert len(scores) == 41
    assert scores[:40] == scores[:2] * 20
    assert scores[0] < 0.5 < scores[1]


def test_suggests_words_used_in_same_context(spark, snapshot_of):
    rng = random.Random(4)
    hints = ["nolock", "readpast", "snapshot"]
    discount_terms = ["voucher", "coupon", "rebate"]
    lines = (
        f"select amount with ({rng.choice(hints)}) where\nredeem {rng.choice(discount_terms)} today"
        for _ in range(200)
    )
    snapshot = snapshot_of(
        catalog_definitions=[("shop", n, 1, line) for n, line in enumerate(lines)],
        watch_keywords=[("NOLOCK",), ("voucher",), ("nowhere",)],
    )
    suggestions = defaultdict(set)
    for row in learning.related_keyword_suggestions(
        spark, snapshot, places=2
    ).collect():
        suggestions[row.keyword].add(row.suggestion)
    assert suggestions == {"NOLOCK": set(hints[1:]), "voucher": set(discount_terms[1:])}


def test_sample_suggestions_are_specific_and_cover_rare_keywords(spark, data_folder):
    suggestions = defaultdict(set)
    snapshot = str(data_folder / "sf0.01")
    for row in learning.related_keyword_suggestions(
        spark, snapshot, places=5
    ).collect():
        suggestions[row.keyword].add(row.suggestion)
    generic_nouns = {"order", "payment", "account", "customer", "batch"}
    assert (
        len(suggestions["deadlock"] & {"dedlock", "deadlok", "deadlck", "daedlock"})
        >= 2
    )
    assert suggestions["deadlock"].isdisjoint(generic_nouns)
    assert "rowlock" in suggestions["NOLOCK"]
    assert suggestions["cursor"]


def test_suggestion_precision_exceeds_string_similarity_baseline(spark, data_folder):
    snapshot = data_folder / "sf0.01"
    texts = (
        pq.read_table(snapshot / "catalog_definitions.parquet")["text"]
        .drop_null()
        .to_pylist()
    )
    vocabulary = set(re.findall(r"[^\W\d_]+", " ".join(texts).lower()))
    watchlist = pq.read_table(snapshot / "watch_keywords.parquet")[
        "keyword"
    ].to_pylist()
    vocabulary -= set(map(str.lower, watchlist))

    def compute_precision(suggest):
        labeled_keywords = list(filter(classes_of, watchlist))
        shared_classes = (
            classes_of(word) & classes_of(suggestion)
            for word in labeled_keywords
            for suggestion in suggest(word)
        )
        return sum(map(bool, shared_classes)) / (5 * len(labeled_keywords))

    def suggest_by_spelling(keyword):
        candidates = [
            word for word in vocabulary if keyword not in word and word not in keyword
        ]
        return get_close_matches(keyword, candidates, n=5, cutoff=0)

    suggestions_df = learning.related_keyword_suggestions(
        spark, str(snapshot), places=5
    )
    related_rows = suggestions_df.filter("kind = 'related'").collect()
    model_precision = compute_precision(
        lambda word: [row.suggestion for row in related_rows if row.keyword == word]
    )
    baseline_precision = compute_precision(
        lambda word: suggest_by_spelling(word.lower())
    )
    assert model_precision > 1.5 * baseline_precision > 0


def test_suggests_single_occurrence_word_split_across_fragments(spark, snapshot_of):
    fragments = [
        ("shop", 1, 1, "open tx now\nopen c"),
        ("shop", 1, 2, "x now\nsomething else"),
    ]
    snapshot = snapshot_of(catalog_definitions=fragments * 2, watch_keywords=[("tx",)])
    rows = learning.related_keyword_suggestions(spark, snapshot).collect()
    assert [(row.suggestion, row.similarity, row.uses) for row in rows] == [
        ("cx", 1.0, 1)
    ]


def test_topics_match_subjects_and_cover_all_matching_objects(spark, snapshot_of):
    rng = random.Random(8)
    subjects = [
        "invoice payment refund tariff ledger".split(),
        "pallet berth cargo manifest carrier".split(),
        "salary roster shift bonus contract".split(),
    ]
    texts = ["lock " + " ".join(rng.choices(subjects[n % 3], k=12)) for n in range(60)]
    snapshot = snapshot_of(
        catalog_databases=[("shop", CASE_INSENSITIVE_COLLATION)],
        catalog_definitions=[
            ("shop", n, 1, text)
            for n, text in enumerate([*texts, "lock", "no hit here"])
        ],
    )
    rows = learning.hit_topic_groups(spark, snapshot, topics=3).collect()
    ids_by_topic = defaultdict(set)
    for row in rows:
        ids_by_topic[row.topic].add(row.object_id)
        assert set(row.topic_words) <= set(subjects[row.object_id % 3])
    assert ids_by_topic.pop(0) == {60}
    assert sorted(map(sorted, ids_by_topic.values())) == [
        list(range(n, 60, 3)) for n in range(3)
    ]


BILLING = "invoice payment refund"
SHIPPING = "berth cargo pallet"
STAFF = "bonus roster salary"
HIGH_FREQUENCY_WORDS = " ".join(map("".join, product("qx", *[ascii_lowercase] * 3)))

# Each case is (object count per text, number of topics requested).
TOPIC_CASES = {
    "fewer texts than topics": ({BILLING: 120, SHIPPING: 100, STAFF: 80}, 12),
    "one subject holds most objects": ({BILLING: 90, SHIPPING: 6, STAFF: 4}, 3),
    "a subject behind 35,000 commoner words": (
        {HIGH_FREQUENCY_WORDS: 6, BILLING: 5},
        2,
    ),
}


def collect_topic_groups(spark, snapshot_of, texts, num_topics):
    snapshot = snapshot_of(
        catalog_databases=[("shop", CASE_INSENSITIVE_COLLATION)],
        catalog_definitions=[
            ("shop", n, 1, f"lock {text}") for n, text in enumerate(texts)
        ],
    )
    return sorted(
        learning.hit_topic_groups(spark, snapshot, topics=num_topics).collect()
    )


@pytest.mark.parametrize("case", TOPIC_CASES)
def test_assigns_distinct_topic_to_each_subject(spark, snapshot_of, case):
    object_counts, num_topics = TOPIC_CASES[case]
    rows = collect_topic_groups(
        spark, snapshot_of, Counter(object_counts).elements(), num_topics
    )
    assert [(row.topic, row.topic_words) for row in rows] == [
        (topic, text.split()[:5])
        for topic, (text, count) in enumerate(object_counts.items(), 1)
        for _ in range(count)
    ]


def test_single_object_gets_default_topic_with_no_words(spark, snapshot_of):
    assert list(
        map(tuple, collect_topic_groups(spark, snapshot_of, [BILLING], 12))
    ) == [("shop", 0, 0, [])]
