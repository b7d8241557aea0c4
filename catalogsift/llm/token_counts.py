"""Exact token statistics from a histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. Totals, quantiles and truncation
statistics are then derived from cumulative sums in descending order of length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogsift.llm.tokens import encode_documents
from catalogsift.sources.workspace import stash

# Cumulative sums are computed within bands of this many lengths, then across bands. Spark's 2 GB
# string limit caps the number of bands at 2 ** 19.
BAND_WIDTH = 4096


def length_histogram(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return one row per distinct untruncated document length ``n_tokens``.

    ``n_docs`` counts documents of that length. ``docs_at_least`` counts those of at least that
    length, and ``tokens_at_least`` sums their tokens. ``truncated_tokens`` is the total after
    truncating every document to this length, and ``share_at_most`` is the fraction of documents
    that need no truncation. Every row includes ``total_docs`` and ``total_tokens``.

    Null and empty texts have length 0. Every row is counted regardless of its ID, including
    duplicates. Other columns are ignored, and empty input returns no rows.
    """
    by_length = encode_documents(documents, tokenizer).groupBy("n_tokens")
    counts = stash(by_length.agg(F.count("*").alias("n_docs")), "lengths")
    banded = counts.withColumn("band", F.floor(F.col("n_tokens") / BAND_WIDTH))
    doc_sum = F.sum("n_docs")
    token_sum = F.sum(F.col("n_docs") * F.col("n_tokens"))

    bands_desc = Window.orderBy(F.desc("band"))
    higher_bands = bands_desc.rowsBetween(Window.unboundedPreceding, -1)
    all_bands = bands_desc.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_totals = banded.groupBy("band").agg(
        doc_sum.alias("docs"), token_sum.alias("tokens")
    )
    band_offsets = band_totals.select(
        "band",
        F.zeroifnull(F.sum("docs").over(higher_bands)).alias("docs_above"),
        F.zeroifnull(F.sum("tokens").over(higher_bands)).alias("tokens_above"),
        F.sum("docs").over(all_bands).alias("total_docs"),
        F.sum("tokens").over(all_bands).alias("total_tokens"),
    )

    band_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    cumulative = banded.join(band_offsets, "band").select(
        "n_tokens",
        "n_docs",
        (doc_sum.over(band_window) + F.col("docs_above")).alias("docs_at_least"),
        (token_sum.over(band_window) + F.col("tokens_above")).alias("tokens_at_least"),
        "total_docs",
        "total_tokens",
    )
    return cumulative.select(
        "*",
        (F.col("total_tokens") - _tokens_over_limit(F.col("n_tokens"))).alias(
            "truncated_tokens"
        ),
        (_cumulative_docs() / F.col("total_docs")).alias("share_at_most"),
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the ``truncated_docs`` and remaining ``truncated_tokens`` for each ``context_limit``.

    Duplicate limits produce one row. An empty histogram produces no rows.
    """
    limit = F.col("context_limit")
    is_over = F.col("n_tokens") > limit
    # Both sums reach their maximum at the shortest length that exceeds the limit.
    dropped_tokens = F.max(F.when(is_over, _tokens_over_limit(limit)).otherwise(0))
    exploded_limits = F.explode(F.lit(list(limits)).cast("array<long>"))
    return (
        histogram.withColumn("context_limit", exploded_limits)
        .groupBy("context_limit")
        .agg(
            F.max(F.when(is_over, F.col("docs_at_least")).otherwise(0)).alias(
                "truncated_docs"
            ),
            (F.max("total_tokens") - dropped_tokens).alias("truncated_tokens"),
        )
    )


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` covering that fraction of documents.

    Duplicate shares produce one row. A share above 1 or an empty histogram produces no rows.
    """
    exploded_shares = F.explode(
        F.lit([float(share) for share in shares]).cast("array<double>")
    )
    min_docs = F.col("share").cast("decimal(13, 12)") * F.col("total_docs")
    eligible = histogram.withColumn("share", exploded_shares).filter(
        _cumulative_docs() >= min_docs
    )
    return eligible.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def context_limits(
    histogram: DataFrame, limits: Sequence[int], shares: Sequence[float]
) -> DataFrame:
    """Return `truncated_totals` for the given limits and for the quantile of each ``share``."""
    n_longer = F.col("docs_at_least") - F.col("n_docs")
    quantiles = length_quantiles(histogram, shares).join(histogram, "n_tokens")
    by_share = quantiles.select("n_tokens", n_longer, "truncated_tokens", "share")
    return (
        truncated_totals(histogram, limits)
        .withColumn("share", F.lit(None))
        .union(by_share)
    )


def _tokens_over_limit(limit: Column) -> Column:
    return F.col("tokens_at_least") - limit * F.col("docs_at_least")


def _cumulative_docs() -> Column:
    return F.col("total_docs") - F.col("docs_at_least") + F.col("n_docs")
