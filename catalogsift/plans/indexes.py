"""Jobs that index or bucket a snapshot once to reduce I/O and shuffling in later searches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from catalogsift.operators import where_used
from catalogsift.operators.matching import keyword_list
from catalogsift.operators.search import search_detailed
from catalogsift.operators.substring_index import SubstringIndex
from catalogsift.plans.common import DEAD_LOCK, open_catalog, watch_keywords
from catalogsift.sources.buckets import BucketedObjects
from catalogsift.sources.snapshot import Catalog, read_table
from catalogsift.sources.tables import save_table
from catalogsift.sources.workspace import new_temp_path, scratch_scope


def substring_index_search(
    spark: SparkSession,
    snapshot: str,
    *,
    ask: Sequence[str] = (),
    reuse: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Build a substring index over all source text and search it for the watch keywords.

    Overwrites any existing index in ``output``. To search for other keywords without
    rebuilding the index, set ``reuse`` and pass the keywords in ``ask``.
    """
    catalog, databases = open_catalog(spark, snapshot)
    index = SubstringIndex(spark, output or new_temp_path(spark, "substring-index"))
    if not reuse:
        index.build(catalog.definitions)
    return index.search(
        databases, keyword_list(ask) if ask else watch_keywords(spark, snapshot)
    )


def substring_index_refresh(
    spark: SparkSession, snapshot: str, *, output: str | None = None
) -> DataFrame:
    """Apply the change log to a substring index and search it for the watch keywords.

    The first run for a given ``output`` indexes the full snapshot. Later runs index only changed
    definitions.
    """
    catalog, databases = open_catalog(spark, snapshot)
    index = SubstringIndex(spark, output or new_temp_path(spark, "substring-index"))
    if not index.builds.exist():
        index.build(catalog.definitions)
    index.follow(read_table(spark, snapshot, "object_changes"))
    return index.search(databases, watch_keywords(spark, snapshot))


def search_detailed_indexed(
    spark: SparkSession,
    snapshot: str,
    *,
    keywords: Sequence[str] = DEAD_LOCK,
    match: str = "all",
    scope: str = "body",
    reuse: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Run the detailed search, prefiltering source text with a new or existing substring index."""
    catalog = Catalog.from_folder(spark, snapshot)
    search_terms = keyword_list(keywords)
    index = SubstringIndex(spark, output or new_temp_path(spark, "substring-index"))
    if not reuse:
        index.build(catalog.definitions)
    return search_detailed(
        index.narrow(catalog, search_terms), keywords, match=match, scope=scope
    )


def search_detailed_bucketed(
    spark: SparkSession,
    snapshot: str,
    *,
    keywords: Sequence[str] = DEAD_LOCK,
    match: str = "all",
    scope: str = "names",
    buckets: int | None = None,
    reuse: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Run the detailed search on a new or existing bucketed objects table, shuffling only hits."""
    catalog = Catalog.from_folder(spark, snapshot)
    bucketed_objects = BucketedObjects(
        spark, output or new_temp_path(spark, "bucketed-objects")
    )
    if not reuse:
        bucketed_objects.build(catalog, buckets)
    return search_detailed(
        bucketed_objects.attach(catalog), keywords, match=match, scope=scope
    )


def name_dictionary_search(
    spark: SparkSession, snapshot: str, *, output: str | None = None
) -> DataFrame:
    """Save a where-used index of the server's object and column names, and count uses by name."""
    catalog, databases = open_catalog(spark, snapshot)
    names = where_used.catalog_names(catalog, databases)
    with scratch_scope(spark):
        matches_df = where_used.name_uses(catalog.definitions, databases, names)
        sorted_df = matches_df.sortWithinPartitions("name")
        usages_df = save_table(sorted_df, output or new_temp_path(spark, "where-used"))
    return where_used.usage_counts(usages_df, names, catalog)
