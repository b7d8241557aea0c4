"""Keyword search jobs: flat, detailed and specialized variants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from catalogsift.operators import combined_search, search
from catalogsift.operators.databases import DatabaseList
from catalogsift.plans.common import DEAD_LOCK, open_catalog
from catalogsift.sources.snapshot import Catalog


def search_flat(
    spark: SparkSession,
    snapshot: str,
    *,
    keywords: Sequence[str] = ("key_word",),
    databases: DatabaseList = ("ledger_core", "ORDERS_EU", "-depot_fr"),
    match: str = "all",
    scope: str = "body",
) -> DataFrame:
    """Search source text in the given databases and rank the matching objects by type."""
    catalog = Catalog.from_folder(spark, snapshot)
    return search.search_flat(catalog, keywords, databases, match=match, scope=scope)


def search_flat_all_keywords(
    spark: SparkSession, snapshot: str, *, keywords: Sequence[str] = DEAD_LOCK
) -> DataFrame:
    """Find objects and columns in all databases that match every keyword by name or source text."""
    catalog = Catalog.from_folder(spark, snapshot)
    return search.search_flat(catalog, keywords, all_databases=True, scope="both")


def search_flat_any_keyword(
    spark: SparkSession, snapshot: str, *, keywords: Sequence[str] = DEAD_LOCK
) -> DataFrame:
    """Find objects and columns in all databases that match any keyword, with a flag per keyword."""
    catalog = Catalog.from_folder(spark, snapshot)
    return search.search_flat(
        catalog, keywords, all_databases=True, scope="both", match="any"
    )


def search_flat_pooled(
    spark: SparkSession,
    snapshot: str,
    *,
    keywords: Sequence[str] = DEAD_LOCK,
    databases: DatabaseList = None,
    match: str = "all",
    scope: str = "both",
    ranked: bool = False,
) -> DataFrame:
    """Run the flat search, treating same-named entities across databases as a single entity."""
    return search.search_flat(
        Catalog.from_folder(spark, snapshot),
        keywords,
        databases,
        match=match,
        scope=scope,
        all_databases=databases is None,
        pool_names=True,
        ranked=ranked,
    )


def search_detailed(
    spark: SparkSession,
    snapshot: str,
    *,
    keywords: Sequence[str] = DEAD_LOCK,
    databases: DatabaseList = None,
    match: str = "all",
    scope: str = "names",
    include_system: bool = False,
) -> DataFrame:
    """Search object, column and Service Broker entity names, returning hits with their parents."""
    catalog = Catalog.from_folder(spark, snapshot)
    return search.search_detailed(
        catalog,
        keywords,
        databases,
        match=match,
        scope=scope,
        include_system=include_system,
    )


def search_detailed_bodies(
    spark: SparkSession, snapshot: str, *, keywords: Sequence[str] = DEAD_LOCK
) -> DataFrame:
    """Find objects in all user databases whose source text contains every keyword."""
    return search_detailed(spark, snapshot, keywords=keywords, scope="body")


def search_detailed_listed(
    spark: SparkSession,
    snapshot: str,
    *,
    keywords: Sequence[str] = DEAD_LOCK,
    databases: str = "'ledger_core', [orders_eu], depot_fr , crm archive,,master",
) -> DataFrame:
    """Search source text for any keyword, given a raw comma-separated list of databases."""
    return search_detailed(
        spark,
        snapshot,
        keywords=keywords,
        databases=databases,
        match="any",
        scope="body",
    )


def search_detailed_everywhere(
    spark: SparkSession, snapshot: str, *, keywords: Sequence[str] = DEAD_LOCK
) -> DataFrame:
    """Search all source text and names for any keyword, including system tables."""
    return search_detailed(
        spark,
        snapshot,
        keywords=keywords,
        match="any",
        scope="both",
        include_system=True,
    )


def search_detailed_pooled(
    spark: SparkSession,
    snapshot: str,
    *,
    keywords: Sequence[str] = DEAD_LOCK,
    databases: DatabaseList = "ledger_core, LEDGER_CORE, Orders_EU, depot_fr, billing_bin",
    match: str = "all",
    scope: str = "names",
    include_system: bool = False,
    ranked: bool = False,
) -> DataFrame:
    """Search names, pooling same-named entities and counting a database each time it is listed."""
    return search.search_detailed(
        Catalog.from_folder(spark, snapshot),
        keywords,
        databases,
        match=match,
        scope=scope,
        include_system=include_system,
        pool_names=True,
        ranked=ranked,
    )


def search_with_exclusions(
    spark: SparkSession,
    snapshot: str,
    *,
    required: Sequence[str] = ("update", "lock"),
    optional: Sequence[str] = ("dead", "timeout"),
    forbidden: Sequence[str] = ("nolock",),
) -> DataFrame:
    """Run a boolean search of source text with required, optional and forbidden keywords."""
    catalog, databases = open_catalog(spark, snapshot)
    return combined_search.boolean_search(
        catalog, databases, required, optional, forbidden
    )


def search_by_parent(
    spark: SparkSession, snapshot: str, *, keywords: Sequence[str] = DEAD_LOCK
) -> DataFrame:
    """Find tables that match every keyword after rolling up column, constraint and trigger hits."""
    catalog, databases = open_catalog(spark, snapshot)
    return combined_search.family_search(catalog, databases, keywords)


def search_misspelled_names(
    spark: SparkSession, snapshot: str, *, keyword: str = "deadlock", max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match a keyword in object and column names to catch typos an exact search misses."""
    return combined_search.fuzzy_search_names(
        Catalog.from_folder(spark, snapshot), keyword, max_edits
    )


def collation_blind_spots(
    spark: SparkSession,
    snapshot: str,
    *,
    keywords: Sequence[str] = (*DEAD_LOCK, "Invoice", "depot"),
) -> DataFrame:
    """List hits that a search misses due to a database's case- or accent-sensitive collation."""
    catalog, databases = open_catalog(spark, snapshot)
    return combined_search.find_hits_hidden_by_collation(catalog, databases, keywords)
