"""Machine learning jobs for triaging search hits and suggesting keywords."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsift.operators.databases import exclude_system_databases
from catalogsift.operators.hits import collect_keywords_by_object
from catalogsift.operators.matching import keyword_list
from catalogsift.operators.relevance_model import RelevanceModel, extract_hit_features
from catalogsift.operators.suggestions import suggest_keywords
from catalogsift.operators.topics import MAX_FEATURES, cluster_by_topic
from catalogsift.plans.common import DEAD_LOCK, open_catalog, user_definitions
from catalogsift.sources.snapshot import read_table
from catalogsift.sources.workspace import checkpoint, new_temp_path


def hit_relevance_model(
    spark: SparkSession, snapshot: str, *, output: str | None = None
) -> DataFrame:
    """Train a relevance model on review labels, save it, and score every reviewed hit.

    Reviews whose object ID is a multiple of 5 are marked ``held_out`` and reserved for
    evaluation. Existing models are never overwritten, so ``output`` must not already exist.
    """
    reviews_df = read_table(spark, snapshot, "hit_reviews")
    reviews_df = reviews_df.withColumn("held_out", F.col("object_id") % 5 == 0)
    definitions_df = read_table(spark, snapshot, "catalog_definitions")
    features_df = checkpoint(extract_hit_features(reviews_df, definitions_df))
    path = output or new_temp_path(spark, "relevance-model")
    RelevanceModel.train(features_df.filter(~F.col("held_out"))).save(path)
    return (
        RelevanceModel.load(path)
        .score(features_df)
        .select("review_id", "held_out", "probability")
    )


def related_keyword_suggestions(
    spark: SparkSession, snapshot: str, *, places: int = 10
) -> DataFrame:
    """Suggest terms used similarly to each watch keyword in source text and column names."""
    columns_df = exclude_system_databases(
        read_table(spark, snapshot, "catalog_columns")
    )
    watchlist_df = read_table(spark, snapshot, "watch_keywords")
    return suggest_keywords(
        user_definitions(spark, snapshot), columns_df, watchlist_df, places
    )


def hit_topic_groups(
    spark: SparkSession,
    snapshot: str,
    *,
    keywords: Sequence[str] = DEAD_LOCK,
    topics: int = 12,
    max_features: int = MAX_FEATURES,
) -> DataFrame:
    """Cluster objects whose source text contains any keyword into topics for batch review."""
    catalog, databases = open_catalog(spark, snapshot)
    hits_df = collect_keywords_by_object(
        catalog.definitions, databases, keyword_list(keywords)
    )
    definitions_df = databases.restrict(catalog.definitions)
    return cluster_by_topic(definitions_df, hits_df, topics, max_features=max_features)
