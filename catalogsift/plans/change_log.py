"""Jobs that process the log of changes made after the snapshot."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from catalogsift.operators.changes import CatalogStore, IncrementalHitTable
from catalogsift.operators.databases import exclude_system_databases
from catalogsift.operators.history import KeywordTimeline
from catalogsift.operators.line_diffs import changed_lines
from catalogsift.operators.matching import keyword_list
from catalogsift.plans.common import (
    DEAD_LOCK,
    open_catalog,
    user_definitions,
    watch_keywords,
)
from catalogsift.sources.snapshot import Catalog, read_table
from catalogsift.sources.workspace import new_temp_path


def catalog_merge_changes(
    spark: SparkSession, snapshot: str, *, output: str | None = None
) -> DataFrame:
    """Merge the change log into the stored snapshot, and list the current state of each object.

    The first run stores the snapshot. Later runs with the same ``output`` apply only new changes.
    """
    store = CatalogStore(spark, output or new_temp_path(spark, "merged-catalog"))
    if not store.is_loaded():
        store.load(Catalog.from_folder(spark, snapshot))
    store.merge(read_table(spark, snapshot, "object_changes"))
    return store.inventory()


def hits_refresh_from_changes(
    spark: SparkSession, snapshot: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored watchlist hits, and report each as added, removed or kept.

    The first run searches the snapshot. After that, only changed objects are searched again.
    An ``output`` that was built for different keywords or databases is rejected.
    """
    catalog, databases = open_catalog(spark, snapshot)
    path = output or new_temp_path(spark, "refreshed-hits")
    table = IncrementalHitTable(spark, path, databases, watch_keywords(spark, snapshot))
    if not table.is_loaded():
        table.load(catalog.definitions)
    return table.refresh(read_table(spark, snapshot, "object_changes"))


def change_line_diffs(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the source lines that each change added or removed, for reviewing a deployment."""
    changes = exclude_system_databases(read_table(spark, snapshot, "object_changes"))
    return changed_lines(user_definitions(spark, snapshot), changes)


def search_as_of(
    spark: SparkSession,
    snapshot: str,
    *,
    keywords: Sequence[str] = DEAD_LOCK,
    moment: str = "2025-03-15T00:00:00+00:00",
) -> DataFrame:
    """Search source text as of ``moment``, an ISO 8601 timestamp with a time zone."""
    return _load_timeline(spark, snapshot, keywords).as_of(
        datetime.fromisoformat(moment)
    )


def keyword_history(
    spark: SparkSession, snapshot: str, *, keywords: Sequence[str] = DEAD_LOCK
) -> DataFrame:
    """List the validity periods of each keyword hit, with the changes that open and close them."""
    return _load_timeline(spark, snapshot, keywords).periods()


def keyword_daily_trend(
    spark: SparkSession,
    snapshot: str,
    *,
    keywords: Sequence[str] = (*DEAD_LOCK, "nolock"),
) -> DataFrame:
    """Count the objects that contain each keyword per day, to track cleanup progress."""
    return _load_timeline(spark, snapshot, keywords).daily_trend()


def _load_timeline(
    spark: SparkSession, snapshot: str, keywords: Sequence[str]
) -> KeywordTimeline:
    catalog, databases = open_catalog(spark, snapshot)
    changes = read_table(spark, snapshot, "object_changes")
    return KeywordTimeline(
        catalog.definitions, changes, databases, keyword_list(keywords)
    )
