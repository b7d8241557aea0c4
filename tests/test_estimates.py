"""Approximate results stay within their documented error bounds."""

import pytest

from catalogsift.operators.estimates import ReachSketches
from catalogsift.plans import estimates, estimates_sql
from catalogsift.sources.snapshot import read_table
from tests.comparing import run_sql
from tests.snapshots import CASE_INSENSITIVE_COLLATION


@pytest.fixture(scope="module")
def sample(data_folder):
    return str(data_folder / "sf0.1")


def exact(snapshot, query):
    return {
        key: values
        for key, *values in zip(*run_sql(snapshot, query).to_pydict().values())
    }


def test_reach_is_within_five_percent(spark, sample):
    exact_counts = exact(sample, estimates_sql.EXACT_KEYWORD_REACH)
    rows = estimates.approx_keyword_reach(spark, sample).collect()
    assert len(rows) == len(exact_counts)
    for keyword, *approx_counts in rows:
        for estimate, expected in zip(approx_counts, exact_counts[keyword]):
            assert abs(estimate - expected) <= (
                max(0.05 * expected, 2) if expected else 0
            )


def test_stored_sketches_estimate_reach_for_database_subset(
    spark, snapshot_of, tmp_path
):
    snapshot = snapshot_of(
        catalog_databases=[(db, CASE_INSENSITIVE_COLLATION) for db in "ABC"],
        catalog_columns=[("A", 1, "lock"), ("B", 1, "LOCK"), ("C", 1, "locked")],
        watch_keywords=[("lock",), ("nowhere",)],
    )
    estimates.approx_keyword_reach(spark, snapshot, output=str(tmp_path))
    watchlist_df = read_table(spark, snapshot, "watch_keywords")
    rows = (
        ReachSketches(spark, str(tmp_path)).estimate(watchlist_df, ["a", "B"]).collect()
    )
    assert sorted(map(tuple, rows)) == [("lock", 1, 2), ("nowhere", 0, 0)]


def test_frequent_words_include_all_heavy_hitters_and_no_rare_words(spark, sample):
    exact_counts = {
        word: n for word, (n,) in exact(sample, estimates_sql.EXACT_WORD_COUNTS).items()
    }
    total = sum(exact_counts.values())
    approx_counts = dict(estimates.approx_frequent_words(spark, sample).collect())
    assert {word for word, n in exact_counts.items() if n >= 0.002 * total} <= set(
        approx_counts
    )
    for word, estimate in approx_counts.items():
        assert exact_counts[word] >= 0.001 * total
        assert abs(estimate - exact_counts[word]) <= 0.0005 * total


def test_hit_shares_are_within_tolerance_and_deterministic(spark, sample):
    exact_shares = exact(sample, estimates_sql.EXACT_HIT_SHARES)
    approx_shares = dict(estimates.approx_hit_share(spark, sample).collect())
    assert approx_shares.keys() == exact_shares.keys()
    for keyword, (expected,) in exact_shares.items():
        assert abs(approx_shares[keyword] - expected) <= (0.02 if expected else 0)
    assert dict(estimates.approx_hit_share(spark, sample).collect()) == approx_shares


def test_duplicate_and_encrypted_fragments_do_not_bias_sample(spark, snapshot_of):
    readable = [("shop", n, 1, "lock" if n % 4 == 0 else "free") for n in range(2_000)]
    encrypted = [("shop", n, 1, None) for n in range(2_000, 20_000)]
    snapshot = snapshot_of(
        catalog_databases=[("shop", CASE_INSENSITIVE_COLLATION)],
        catalog_definitions=readable + encrypted + readable[:1] * 10_000,
        watch_keywords=[("lock",)],
    )
    (row,) = estimates.approx_hit_share(spark, snapshot, tolerance=0.1).collect()
    assert row.share == pytest.approx(0.25, abs=0.1)
