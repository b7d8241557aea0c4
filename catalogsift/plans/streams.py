"""Streaming jobs that process all available input and then stop.

Rerunning a job with the same ``output`` resumes it and reads only new files. Each micro-batch reads
at most ``files_per_batch`` files, which limits the work lost if a job stops mid-backlog.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from catalogsift.plans.common import DEAD_LOCK, open_catalog, watch_keywords
from catalogsift.sources.snapshot import Catalog, read_stream
from catalogsift.sources.workspace import new_temp_path
from catalogsift.streaming.changes import (
    change_alerts,
    current_matches,
    daily_counts,
    with_keyword_flags,
)
from catalogsift.streaming.fragments import build_completed_matches_pipeline
from catalogsift.streaming.requests import answered_requests

FILES_PER_BATCH = 1_000


def stream_definition_search(
    spark: SparkSession,
    snapshot: str,
    *,
    keywords: Sequence[str] = DEAD_LOCK,
    files_per_batch: int = FILES_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Emit each object as soon as the fragments received so far contain all keywords."""
    fragments = read_stream(spark, snapshot, "catalog_definitions", files_per_batch)
    catalog = Catalog.from_folder(spark, snapshot)
    path = output or new_temp_path(spark, "streamed-search")
    return build_completed_matches_pipeline(
        fragments, catalog, keywords, path
    ).catch_up()


def stream_change_alerts(
    spark: SparkSession,
    snapshot: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Emit one alert per change and watch keyword found in the object's name or new text."""
    _, databases = open_catalog(spark, snapshot)
    changes = read_stream(spark, snapshot, "object_changes", files_per_batch)
    path = output or new_temp_path(spark, "change-alerts")
    return change_alerts(
        changes, databases, watch_keywords(spark, snapshot), path
    ).catch_up()


def stream_current_matches(
    spark: SparkSession,
    snapshot: str,
    *,
    keywords: Sequence[str] = DEAD_LOCK,
    files_per_batch: int = FILES_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Maintain a table of changed objects whose latest version matches a keyword."""
    _, databases = open_catalog(spark, snapshot)
    changes = read_stream(spark, snapshot, "object_changes", files_per_batch)
    path = output or new_temp_path(spark, "current-matches")
    return with_keyword_flags(
        current_matches(changes, databases, keywords, path).catch_up(), keywords
    )


def stream_daily_keyword_counts(
    spark: SparkSession,
    snapshot: str,
    *,
    keywords: Sequence[str] = (*DEAD_LOCK, "nolock"),
    files_per_batch: int = FILES_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Count matching changes per day, database and keyword, reporting late arrivals separately."""
    _, databases = open_catalog(spark, snapshot)
    changes = read_stream(spark, snapshot, "object_changes", files_per_batch)
    path = output or new_temp_path(spark, "daily-counts")
    return daily_counts(changes, databases, keywords, path).catch_up()


def stream_saved_searches(
    spark: SparkSession,
    snapshot: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Process search requests as they arrive and log the outcome of each."""
    requests = read_stream(spark, snapshot, "saved_searches", files_per_batch)
    path = output or new_temp_path(spark, "answered-requests")
    return answered_requests(
        requests, Catalog.from_folder(spark, snapshot), path
    ).catch_up()
