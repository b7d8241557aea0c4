"""Jobs that search all user databases for every keyword on the watchlist."""

from pyspark.sql import DataFrame, SparkSession

from catalogsift.operators import watchlist
from catalogsift.operators.databases import select_databases
from catalogsift.operators.full_collations import FullCollations
from catalogsift.operators.hits import broker_hits, detailed_hits
from catalogsift.plans.common import open_catalog, watch_keywords
from catalogsift.sources.snapshot import Catalog, read_table
from catalogsift.sources.tables import save_table
from catalogsift.sources.workspace import new_temp_path


def watchlist_definition_hits(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return one row per object and watch keyword found in its source text."""
    catalog, databases = open_catalog(spark, snapshot)
    return watchlist.definition_hits(
        catalog, databases, watch_keywords(spark, snapshot)
    )


def watchlist_object_name_hits(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return one row per object and watch keyword found in its name, with the parent object."""
    catalog, databases = open_catalog(spark, snapshot)
    return watchlist.object_name_hits(
        catalog, databases, watch_keywords(spark, snapshot)
    )


def watchlist_column_hits(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return one row per column and watch keyword found in its name, with the parent object."""
    catalog, databases = open_catalog(spark, snapshot)
    return watchlist.column_hits(catalog, databases, watch_keywords(spark, snapshot))


def watchlist_broker_hits(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return watch keyword hits in Service Broker message type, contract and service names."""
    catalog, databases = open_catalog(spark, snapshot)
    return broker_hits(catalog, databases, watch_keywords(spark, snapshot))


def search_locale_collations(spark: SparkSession, snapshot: str) -> DataFrame:
    """Search text and names for watch keywords using each database's locale-specific collation.

    Case and accent sensitivity are independent and follow the reported ``collation``. ``set``
    identifies the hit location, as in the detailed search. ``parent_object_name`` is an empty
    string for entities without a parent.
    """
    catalog = Catalog.from_folder(spark, snapshot)
    collations = FullCollations(select_databases(catalog.databases))
    keywords = collations.keywords(read_table(spark, snapshot, "watch_keywords"))
    hits = collations.with_collation(detailed_hits(catalog, collations.scope, keywords))
    output_cols = [
        "db",
        "collation",
        "object_name",
        "type",
        "parent_object_name",
        "set",
        "keyword",
    ]
    return hits.select(*output_cols).fillna("", "parent_object_name").distinct()


def watchlist_matrix(
    spark: SparkSession, snapshot: str, *, output: str | None = None
) -> DataFrame:
    """Write a table with one flag column per watch keyword and return the flags set per object."""
    catalog, databases = open_catalog(spark, snapshot)
    wide_df = watchlist.wide_flags(
        catalog.definitions, databases, watch_keywords(spark, snapshot)
    )
    return watchlist.list_set_flags(
        save_table(wide_df, output or new_temp_path(spark, "keyword-matrix"))
    )


def watchlist_keyword_totals(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count hits by location for each watch keyword, including keywords with no hits."""
    catalog, databases = open_catalog(spark, snapshot)
    keywords = read_table(spark, snapshot, "watch_keywords")
    return watchlist.keyword_totals(catalog, databases, keywords)


def hit_counts_rollup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Roll up text hit counts by keyword, database and type to estimate follow-up effort."""
    catalog, databases = open_catalog(spark, snapshot)
    return watchlist.hit_rollup(catalog, databases, watch_keywords(spark, snapshot))


def keyword_pairs(spark: SparkSession, snapshot: str) -> DataFrame:
    """For each pair of co-occurring watch keywords, count objects matching both and either."""
    catalog, databases = open_catalog(spark, snapshot)
    keywords = watch_keywords(spark, snapshot)
    return watchlist.keyword_overlap(catalog.definitions, databases, keywords)


def watchlist_redundant_keywords(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find keywords whose text hits are a subset of another keyword's, to prune the watchlist."""
    catalog, databases = open_catalog(spark, snapshot)
    keywords = watch_keywords(spark, snapshot)
    return watchlist.find_redundant_keywords(catalog.definitions, databases, keywords)
