"""Test suffix sorting and repeated span removal against a brute-force reference."""

import random
import time
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catalogsift.llm import repeated_spans
from catalogsift.llm.repeated_spans import remove_repeated_spans
from catalogsift.llm.suffix_array import sort_suffixes
from catalogsift.sources.workspace import stash_folder
from tests.llm import brute_force
from tests.llm.samples import (
    LONG_DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    make_near_duplicate,
    generate_prose,
)
from tests.measuring import list_shuffle_files


def run_span_removal(spark, rows, min_length=50, **tuning):
    documents_df = create_documents_df(spark, rows, "block", "kept", "n_bytes")
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in remove_repeated_spans(documents_df, min_length, **tuning).collect()
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 11]), max_size=30
    )
)
def test_suffixes_are_sorted_lexicographically(parts):
    data = b"".join(parts)
    suffix_array = sort_suffixes(np.frombuffer(data, np.uint8), len(data) + 8)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_depth_limited_sort_orders_prefixes_across_many_buckets():
    rng = random.Random(0)
    data = bytes(rng.choices(b"abcdefgh", k=40_000)) * 2
    suffix_array = sort_suffixes(np.frombuffer(data, np.uint8), 50).tolist()
    prefixes = [data[start : start + 50] for start in suffix_array]
    assert prefixes == sorted(prefixes) and len(set(suffix_array)) == len(data)


def test_removes_only_spans_of_at_least_min_length(spark):
    min_length_text = "".join(f"{number:02}" for number in range(25))
    rows = [
        (1, min_length_text),
        (2, f"<{min_length_text}>"),
        (3, min_length_text[:49]),
        (4, min_length_text[:25]),
        (5, min_length_text[25:]),
    ]
    spans_by_doc_id = {
        doc_id: spans for doc_id, _, spans, _ in run_span_removal(spark, rows)
    }
    assert spans_by_doc_id == {1: (), 2: ((1, 51),), 3: (), 4: (), 5: ()}


@pytest.mark.parametrize(
    ("length", "tuning"),
    [
        (50, {}),
        (50, {"shard_bytes": 1500, "crowd": 6}),
        (17, {"shard_bytes": 4000, "crowd": 1}),
    ],
)
def test_matches_brute_force_for_duplicates_shared_passages_and_edge_cases(
    spark, length, tuning
):
    rng = random.Random(1)
    base_text = generate_prose(1, 90)
    passage = generate_prose(2, 14)
    texts = [base_text] * 25 + [
        make_near_duplicate(base_text, seed, seed % 9) for seed in range(20)
    ]
    texts += [
        f"{generate_prose(n, 12)} {passage} {generate_prose(n + 500, 9)} {passage}"
        for n in range(30)
    ]
    texts += ["".join(rng.choices(["ab", "a" * 30, "é"], k=25)) for _ in range(25)]
    rows = (
        list(zip(rng.sample(range(500), len(texts)), texts))
        + EDGE_CASE_DOCUMENTS
        + [(None, base_text)]
    )
    assert run_span_removal(
        spark, rows, length, **tuning
    ) == brute_force.find_repeated_spans(rows, length)


def test_matches_brute_force_for_long_texts(spark):
    rows = [
        *LONG_DOCUMENTS,
        (1, "a" * 50),
        (950, LONG_DOCUMENTS[0][1][300_000:] + "la " * 99),
    ]
    assert run_span_removal(spark, rows) == brute_force.find_repeated_spans(rows, 50)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert run_span_removal(spark, rows) == brute_force.find_repeated_spans(rows, 50)


def test_shuffle_files_are_cleaned_up_after_each_segment_batch(spark, monkeypatch):
    existing_files = list_shuffle_files(spark)
    purposes = []

    def stash_and_assert_cleanup(df, purpose):
        folder = stash_folder(df, purpose)
        deadline = time.monotonic() + 10
        while (
            list_shuffle_files(spark) - existing_files and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        assert not list_shuffle_files(spark) - existing_files
        purposes.append(purpose)
        return folder

    monkeypatch.setattr(repeated_spans, "stash_folder", stash_and_assert_cleanup)
    rows = [(doc_id, generate_prose(doc_id % 20, 60)) for doc_id in range(24)]
    assert run_span_removal(
        spark, rows, shard_bytes=1000
    ) == brute_force.find_repeated_spans(rows, 50)
    assert purposes.count("verdicts") > 1
