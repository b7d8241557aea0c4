"""Tests for SuperMinHash, union-find and near-duplicate grouping against brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest

from catalogsift.llm import near_duplicates
from catalogsift.llm.bloom import BloomFilter
from catalogsift.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from catalogsift.llm.parity_sketches import (
    fold_to_common_width,
    symmetric_difference_lower_bounds,
    build_sketches,
)
from catalogsift.llm.superminhash import SIGNATURE_SIZE, signatures
from catalogsift.llm.union_find import LINK_SCHEMA, find_roots
from tests.llm import brute_force
from tests.llm.samples import (
    LONG_DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    bag,
    create_documents_df,
    make_near_duplicate,
    generate_prose,
)


def random_hashes(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def test_single_element_signature_has_distinct_rank_per_slot():
    ranks = signatures(random_hashes(0, 3), np.array([1, 1, 1])) >> 40
    assert (np.sort(ranks) == np.arange(SIGNATURE_SIZE)).all()


def test_early_termination_does_not_change_signatures():
    sizes = np.array([1, 0, 7, 300, 2500])
    elements = random_hashes(1, sizes.sum())
    element_signatures = np.split(
        signatures(elements, np.ones(len(elements), int)), np.cumsum(sizes)[:-1]
    )
    expected = [group.min(axis=0, initial=2**64 - 1) for group in element_signatures]
    assert (signatures(elements, sizes) == expected).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    pools = random_hashes(2, 400 * 40).reshape(400, 40)
    sizes = np.full(400, 30)
    left = signatures(pools[:, :30].ravel(), sizes)
    right = signatures(pools[:, 10:].ravel(), sizes)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / SIGNATURE_SIZE


def test_mixed_width_sketches_never_overestimate_symmetric_difference():
    pool = random_hashes(3, 900)
    rng = np.random.default_rng(3)
    sets = [
        pool[:size][rng.random(size) < 0.95] for size in (40, 300, 300, 330, 900, 900)
    ]
    sketches = build_sketches(np.concatenate(sets), np.array(list(map(len, sets))))
    exact_differences = np.array(
        [[len(np.setxor1d(left, right)) for right in sets] for left in sets]
    )
    folded = fold_to_common_width(sketches)
    widest = fold_to_common_width(sketches[4:])
    assert (
        symmetric_difference_lower_bounds(folded, folded) <= exact_differences
    ).all()
    assert (
        symmetric_difference_lower_bounds(widest[:1], widest[1:])
        > 0.85 * exact_differences[4, 5]
    )


def test_templated_pages_have_bounded_replication_and_full_recall(spark, monkeypatch):
    def fill_template(seed):
        rng = random.Random(seed)
        words = generate_prose(9, 300).split()
        for position in rng.sample(range(0, 300, 3), 9 if seed % 10 else 4 + seed % 3):
            words[position] = f"value{rng.randrange(3)}"
        return " ".join(words)

    original_verify = near_duplicates._verify
    candidate_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_verify",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    rows = [(seed, fill_template(seed)) for seed in range(400)]
    groups_df = group_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(3, 0.85, 20_000)
    )
    expected = brute_force.near_duplicates(rows, 3, 0.85)
    assert bag(groups_df) == expected and not all(is_kept for *_, is_kept in expected)
    assert len(candidate_counts) == 2 and sum(candidate_counts) < 3 * len(rows)


def test_finds_roots_of_chain_and_star_graphs_exceeding_task_node_limit(spark):
    chain = random.Random(0).sample(range(120), 120)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(999, leaf) for leaf in range(500, 560)]
    roots_df = find_roots(spark.createDataFrame(edges, LINK_SCHEMA), nodes_in_memory=8)
    expected = [(node, 0) for node in range(1, 120)] + [
        (n, 500) for n in [*range(501, 560), 999]
    ]
    assert bag(roots_df) == Counter(expected)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.85),
        SimilarityConfig(3, 0.85, 1500),
        SimilarityConfig(5, 0.8, 700),
    ],
    ids=str,
)
def test_groups_match_all_pairs_comparison(spark, similarity):
    base = generate_prose(1, 150)
    passage = generate_prose(2, 120)
    texts = [base] * 12 + [base.upper(), "two words", "TWO\nwords", "two words more"]
    texts += [make_near_duplicate(base, seed, 1 + seed % 6) for seed in range(40)]
    texts += [
        make_near_duplicate(generate_prose(3, 150), seed, 1 + seed % 3)
        for seed in range(30)
    ]
    texts += [
        f"{passage} {generate_prose(seed // 2 + 50, 35)} {seed}" for seed in range(24)
    ]
    texts += [f"{passage} {generate_prose(seed, 35)}" for seed in range(100, 110)]
    texts.append(generate_prose(4, 150))
    for seed in range(12):
        texts.append(make_near_duplicate(texts[-1], seed, 3))
    rows = list(zip(random.Random(0).sample(range(800), len(texts)), texts))
    rows += [*EDGE_CASE_DOCUMENTS, (None, base)]
    random.Random(1).shuffle(rows)
    documents_df = create_documents_df(spark, rows, "digest", "row", "kept")
    actual = bag(group_near_duplicates(documents_df, similarity))
    assert actual == brute_force.near_duplicates(
        rows, similarity.width, similarity.threshold
    )


def test_threshold_is_inclusive_and_long_documents_are_not_truncated(spark):
    words = generate_prose(7, 22).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:19])), (3, " ".join(words[4:]))]
    long_text = LONG_DOCUMENTS[0][1]
    rows += [
        *LONG_DOCUMENTS,
        (4, make_near_duplicate(long_text, 1, 900)),
        (5, long_text[:500_000]),
    ]
    groups_df = group_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(3, 0.85)
    )
    assert bag(groups_df) == brute_force.near_duplicates(rows, 3, 0.85)
    assert set(bag(groups_df.filter("not kept"), "doc_id", "component_id")) == {
        (2, 1),
        (910, 4),
    }


def test_deduplication_keeps_one_complete_row_per_group(spark, monkeypatch):
    # Let every key pass the Bloom filter so the exact join has to identify the unique documents.
    monkeypatch.setattr(BloomFilter, "split", lambda _, df: (df, df.limit(0)))
    base = generate_prose(1, 200)
    rows = [
        (5, base),
        (3, make_near_duplicate(base, 1, 1)),
        (8, base),
        (None, base),
        *EDGE_CASE_DOCUMENTS,
    ]
    documents_df = create_documents_df(
        spark, rows, "root", "digest", "row", "salt", "bloom_block"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert bag(deduplicated_df, "doc_id", "text") == Counter(
        {rows[1], *EDGE_CASE_DOCUMENTS}
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, None)]])
def test_handles_empty_input_and_null_texts(spark, rows):
    actual = bag(group_near_duplicates(create_documents_df(spark, rows)))
    assert actual == brute_force.near_duplicates(rows, 5, 0.8)
