"""Low-cost estimates for choosing keywords before running a full search."""

from collections.abc import Iterable
from math import ceil, log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsift.functions.text import IDENTIFIER_CHARS
from catalogsift.functions.tokenizer import Tokenizer
from catalogsift.operators.databases import DatabaseScope
from catalogsift.operators.matching import (
    Keywords,
    keyword_table,
    match_name,
    match_text,
)
from catalogsift.operators.texts import distinct_fragments
from catalogsift.sources.schemas import FRAGMENT_KEY, OBJECT_KEY
from catalogsift.sources.tables import Table
from catalogsift.sources.workspace import checkpoint

# 2^14 registers: at most 8 KB per sketch, and a standard error of 0.8%.
HLL_PRECISION = 14


class ReachSketches:
    """HyperLogLog sketches of the columns that each keyword matches in each database.

    Sketches are mergeable, so any set of databases can be estimated without rescanning columns.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Open the sketch table at ``path``, which need not exist yet."""
        schema = "db string, keyword string, distinct_names binary, owners binary"
        self._table = Table(spark, path, schema)

    def build(
        self, columns: DataFrame, scope: DatabaseScope, keywords: Keywords
    ) -> None:
        """Sketch the lowercased names and owners of matching columns, overwriting the table."""
        name_hash = F.xxhash64(F.lower("name"))
        owner_hash = F.xxhash64(*OBJECT_KEY)
        self._table.replace(
            match_name(scope.with_rule(columns), keywords)
            .groupBy("db", "keyword")
            .agg(
                F.hll_sketch_agg(name_hash, HLL_PRECISION).alias("distinct_names"),
                F.hll_sketch_agg(owner_hash, HLL_PRECISION).alias("owners"),
            )
        )

    def estimate(
        self, watchlist: DataFrame, databases: Iterable[str] | None = None
    ) -> DataFrame:
        """Estimate ``distinct_names`` and ``owners`` per keyword in the given or all databases."""
        sketches = self._table.read()
        if databases is not None:
            sketches = sketches.filter(
                F.lower("db").isin([name.lower() for name in databases])
            )
        estimates = sketches.groupBy("keyword").agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("distinct_names", "owners")
            )
        )
        return watchlist.select("keyword").join(estimates, "keyword", "left").fillna(0)


def frequent_words(definitions: DataFrame, support: float = 0.002) -> DataFrame:
    """Estimate ``occurrences`` of words whose share of the distinct fragments reaches ``support``.

    Uses lossy counting: each batch emits only words with a relative frequency of at least
    ``support`` / 4, so at most 4 / ``support`` words. Counts are underestimated by less than
    ``support`` / 4 of the total word count, and no word below 0.75 * ``support`` is reported.
    """
    if not 0 < support <= 1:
        raise ValueError("share must lie between 0 and 1")
    fragments = distinct_fragments(definitions)
    batch_counts = Tokenizer(IDENTIFIER_CHARS).common_per_batch(fragments, support / 4)
    counts = checkpoint(
        batch_counts.groupBy("word").agg(F.sum("uses").alias("occurrences"))
    )
    (total,) = counts.agg(F.sum("occurrences")).first()
    return counts.dropna().filter(F.col("occurrences") >= 0.75 * support * (total or 0))


def estimate_hit_shares(
    definitions: DataFrame,
    scope: DatabaseScope,
    watchlist: DataFrame,
    tolerance: float = 0.02,
    failure_probability: float = 1e-6,
) -> DataFrame:
    """Estimate the ``share`` of distinct non-null fragments containing each watchlist keyword.

    The sample size comes from Hoeffding's inequality, so an estimate's error exceeds ``tolerance``
    with at most ``failure_probability``, regardless of the catalog's size.
    """
    min_size = ceil(log(2 / failure_probability) / (2 * tolerance**2))
    sample, sample_size = _sample_fragments(scope.restrict(definitions), min_size)
    matches = match_text(scope.with_rule(sample), keyword_table(watchlist))
    hit_counts = matches.groupBy("keyword").count()
    share = F.coalesce("count", F.lit(0)) / max(sample_size, 1)
    return watchlist.join(hit_counts, "keyword", "left").select(
        "keyword", share.alias("share")
    )


def _sample_fragments(definitions: DataFrame, min_size: int) -> tuple[DataFrame, int]:
    """Return at least ``min_size`` distinct non-null fragments (all, if fewer) and their count.

    Sampling is by key hash, so it is deterministic and duplicates do not bias it. The sampling
    fraction is estimated from the keys alone, and is increased if too many of the sampled
    fragments turn out to be encrypted.
    """
    (key_count,) = definitions.agg(
        F.approx_count_distinct(F.xxhash64(*FRAGMENT_KEY))
    ).first()
    key_hash = F.shiftrightunsigned(F.xxhash64(*FRAGMENT_KEY), 11) / 2**53
    fraction = 1.2 * min_size / max(key_count, 1)
    while True:
        sample = checkpoint(
            definitions.filter((key_hash < fraction) & F.isnotnull("text")).distinct()
        )
        sample_size = sample.count()
        if sample_size >= min_size or fraction >= 1:
            return sample, sample_size
        fraction *= 1.2 * min_size / max(sample_size, 1)
