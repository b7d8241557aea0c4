"""Tests for best-two-fit bin packing against a naive packer, and lossless sequence round trips."""

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catalogsift.llm.packing import (
    END_ID,
    assemble_sequences,
    best_two_fit,
    cut_pieces,
    pack_pieces,
    plan_sequences,
)
from catalogsift.llm.tokens import TOKEN
from tests.llm.samples import (
    LONG_DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    bag,
    create_documents_df,
    plain_ids,
    generate_prose,
)


def pack_naively(lengths, capacity):
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if pairs and len(current_bin) > 1:
            unpacked = sorted([*unpacked, current_bin.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(length)
                unpacked.remove(length)
        bins.append(Counter(current_bin))
    return bins


def expected_pieces(rows, context_length):
    for doc_id, text in rows:
        ids = np.array([*plain_ids(text), END_ID], TOKEN)
        for piece_index, end in enumerate(
            reversed(range(len(ids), 0, -context_length))
        ):
            start = max(end - context_length, 0)
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9), max_size=8).map(Counter))
def test_histogram_packing_matches_naive_packing(histogram):
    planned_bins = [
        pattern
        for pattern, n_bins in best_two_fit(histogram, 30)
        for _ in range(n_bins)
    ]
    assert planned_bins == pack_naively(histogram.elements(), 30)


def test_pair_swap_saves_bins_and_plan_size_is_independent_of_counts():
    count = 10**10
    assert list(best_two_fit({4: count + 1, 3: 2 * count}, 10)) == [
        ({4: 1, 3: 2}, count),
        ({4: 1}, 1),
    ]


def test_sequences_contain_every_piece_exactly_once(spark):
    rows = (
        [(n, generate_prose(n, n * 7 % 60)) for n in range(90)]
        + EDGE_CASE_DOCUMENTS
        + [(7, "same")] * 60
    )
    pieces_df = cut_pieces(
        create_documents_df(spark, rows, "ids", "piece", "length"), 64
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"offset": F.lit("x"), "rank": F.lit("x")}), 64
    )
    sequences = assemble_sequences(packed_df).collect()

    expected = list(expected_pieces(rows, 64))
    assert Counter(
        (doc_id, piece.tobytes())
        for _, ids, doc_ids, offsets in sequences
        for doc_id, piece in zip(
            doc_ids, np.split(np.frombuffer(ids, TOKEN), offsets[1:])
        )
    ) == Counter((doc_id, ids) for doc_id, *_, ids in expected)
    assert all(
        row.offsets[0] == 0 and len(row.ids) <= 64 * TOKEN.itemsize for row in sequences
    )
    bins = pack_naively([length for *_, length, _ in expected], 64)
    assert sorted(row.sequence_id for row in sequences) == list(range(len(bins)))


def test_splits_only_documents_over_context_length_regardless_of_partitioning(spark):
    rows = [(n, " a" * n) for n in (1022, 1023, 1024, 2047, 2048)] + LONG_DOCUMENTS
    documents_df = create_documents_df(spark, rows)
    plan = bag(plan_sequences(documents_df))
    assert Counter(row[:5] for row in plan.elements()) == Counter(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_pieces(rows, 1024)
    )
    assert bag(plan_sequences(documents_df.repartition(2))) == plan


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert plan_sequences(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)


def test_empty_input_produces_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_pieces(cut_pieces(create_documents_df(spark, [])))
        ).collect()
        == []
    )
