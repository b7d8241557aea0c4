"""Jobs that estimate keyword selectivity."""

from pyspark.sql import DataFrame, SparkSession

from catalogsift.operators.estimates import (
    ReachSketches,
    frequent_words,
    estimate_hit_shares,
)
from catalogsift.plans.common import open_catalog, user_definitions, watch_keywords
from catalogsift.sources.snapshot import read_table
from catalogsift.sources.workspace import new_temp_path


def approx_keyword_reach(
    spark: SparkSession, snapshot: str, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct column names and owners per watchlist keyword from stored sketches."""
    catalog, databases = open_catalog(spark, snapshot)
    sketches = ReachSketches(spark, output or new_temp_path(spark, "reach-summaries"))
    sketches.build(catalog.columns, databases, watch_keywords(spark, snapshot))
    return sketches.estimate(read_table(spark, snapshot, "watch_keywords"))


def approx_frequent_words(
    spark: SparkSession, snapshot: str, *, share: float = 0.002
) -> DataFrame:
    """Find the words that are too common to be useful keywords, without counting every word."""
    return frequent_words(user_definitions(spark, snapshot), share)


def approx_hit_share(
    spark: SparkSession, snapshot: str, *, tolerance: float = 0.02
) -> DataFrame:
    """Estimate from a sample the fraction of fragments that match each watchlist keyword."""
    catalog, databases = open_catalog(spark, snapshot)
    watchlist = read_table(spark, snapshot, "watch_keywords")
    return estimate_hit_shares(catalog.definitions, databases, watchlist, tolerance)
