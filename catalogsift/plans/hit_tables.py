"""Jobs that persist hits, so that reports and later searches need not rescan the catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsift.operators.databases import FLAT, database_scope
from catalogsift.operators.hit_store import (
    DatabaseHitTable,
    AppendableHitTable,
    ResumableSearch,
)
from catalogsift.operators.hits import detailed_hits, flat_hits
from catalogsift.operators.matching import keyword_list
from catalogsift.plans.common import DEAD_LOCK, open_catalog, watch_keywords
from catalogsift.sources.snapshot import Catalog
from catalogsift.sources.tables import save_table
from catalogsift.sources.workspace import new_temp_path

_STORED_KEYWORDS = (*DEAD_LOCK, "key_word")


def flat_hits_store(
    spark: SparkSession,
    snapshot: str,
    *,
    keywords: Sequence[str] = _STORED_KEYWORDS,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the flat search's hit table. A keyword in both name and text produces two rows."""
    catalog = Catalog.from_folder(spark, snapshot)
    hits = flat_hits(
        catalog, database_scope(catalog.databases, FLAT), keyword_list(keywords)
    )
    path = output or new_temp_path(spark, "flat-hits")
    return save_table(
        hits.distinct().drop("set"), path, ["db"], sort_by=["object_name"]
    )


def detailed_hits_store(
    spark: SparkSession,
    snapshot: str,
    *,
    keywords: Sequence[str] = _STORED_KEYWORDS,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the detailed search's hit table with one row per entity, set and keyword."""
    catalog, databases = open_catalog(spark, snapshot)
    hits = detailed_hits(catalog, databases, keyword_list(keywords)).distinct()
    path = output or new_temp_path(spark, "detailed-hits")
    return save_table(hits, path, ["db"], sort_by=["object_name", "parent_object_name"])


def hits_append_keyword(
    spark: SparkSession,
    snapshot: str,
    *,
    additions: Sequence[Sequence[str]] = (DEAD_LOCK, ("key_word",), ("key_word",)),
    output: str | None = None,
) -> DataFrame:
    """Append hits for each keyword batch, skipping stored keywords, and return the report."""
    catalog, databases = open_catalog(spark, snapshot)
    table = AppendableHitTable(spark, output or new_temp_path(spark, "growing-hits"))
    for keywords in additions:
        table.add_keywords(catalog.definitions, databases, keywords)
    return table.report()


def hits_replace_databases(
    spark: SparkSession,
    snapshot: str,
    *,
    databases: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Refresh the stored watchlist text hits, rescanning only the newly exported ``databases``.

    The first run for a given ``output`` searches all databases.
    """
    catalog, online_databases = open_catalog(spark, snapshot)
    path = output or new_temp_path(spark, "database-hits")
    table = DatabaseHitTable(
        spark, path, online_databases, watch_keywords(spark, snapshot)
    )
    table.update(
        catalog.definitions, database_scope(catalog.databases, listed=databases)
    )
    return table.hits()


def search_resume_after_stop(
    spark: SparkSession,
    snapshot: str,
    *,
    wave_size: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Start, stop and resume a search for all watchlist keywords, and count the stored hits.

    The first run stops after one batch, by default a quarter of the databases. The second resumes
    from persisted state alone, as does any later run with the same ``output``, keywords and
    databases.
    """
    catalog = Catalog.from_folder(spark, snapshot)
    keywords = watch_keywords(spark, snapshot)
    path = output or new_temp_path(spark, "resumable-search")
    ResumableSearch(spark, path, catalog, keywords).run(wave_size, max_waves=1)
    resumed_search = ResumableSearch(spark, path, catalog, keywords)
    resumed_search.run(wave_size)
    counts = F.count("*").alias("hits"), F.count_distinct("object_id").alias("objects")
    return resumed_search.hits().groupBy("db", "keyword").agg(*counts)
