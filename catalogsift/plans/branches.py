"""Jobs that run the individual branches of a search.

They return one row per hit instead of one flag column per keyword, which suits downstream
processing and helps identify the step that drops an expected hit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from catalogsift.operators import entities, hits
from catalogsift.operators.databases import FLAT, database_scope
from catalogsift.operators.matching import keyword_list
from catalogsift.plans.common import DEAD_LOCK, open_catalog
from catalogsift.sources.snapshot import Catalog


def search_definitions(
    spark: SparkSession, snapshot: str, *, keywords: Sequence[str] = DEAD_LOCK
) -> DataFrame:
    """List the detailed search's hits in source text."""
    return _detailed_hits(spark, snapshot, keywords, hits.BODY)


def search_object_names(
    spark: SparkSession, snapshot: str, *, keywords: Sequence[str] = DEAD_LOCK
) -> DataFrame:
    """List the detailed search's hits in object names."""
    return _detailed_hits(spark, snapshot, keywords, hits.NAME)


def search_columns(
    spark: SparkSession, snapshot: str, *, keywords: Sequence[str] = DEAD_LOCK
) -> DataFrame:
    """List the detailed search's hits in column names, with the owning object as parent."""
    return _detailed_hits(spark, snapshot, keywords, hits.COLUMN)


def search_broker(
    spark: SparkSession, snapshot: str, *, keywords: Sequence[str] = DEAD_LOCK
) -> DataFrame:
    """List the detailed search's hits in the names of message types, contracts and services."""
    return _detailed_hits(spark, snapshot, keywords, hits.BROKER)


def search_column_paths(
    spark: SparkSession, snapshot: str, *, keywords: Sequence[str] = DEAD_LOCK
) -> DataFrame:
    """List the flat search's hits in column names, as ``schema.object.column``."""
    catalog = Catalog.from_folder(spark, snapshot)
    databases = database_scope(catalog.databases, FLAT)
    column_hits = hits.flat_hits(
        catalog, databases, keyword_list(keywords), [hits.COLUMN]
    )
    return column_hits.drop("set").distinct()


def distinct_matches(
    spark: SparkSession, snapshot: str, *, keywords: Sequence[str] = DEAD_LOCK
) -> DataFrame:
    """List source text hits by ID, including those a search drops for having no object row."""
    catalog, databases = open_catalog(spark, snapshot)
    return hits.text_hits(catalog.definitions, databases, keyword_list(keywords))


def list_objects(spark: SparkSession, snapshot: str) -> DataFrame:
    """List every object with its parent, as a name lookup for the IDs in other jobs' results."""
    return entities.object_directory(Catalog.from_folder(spark, snapshot))


def list_columns(spark: SparkSession, snapshot: str) -> DataFrame:
    """List every column with its owning object."""
    return entities.column_directory(Catalog.from_folder(spark, snapshot))


def list_broker_entities(spark: SparkSession, snapshot: str) -> DataFrame:
    """List all message types, contracts and services in one table."""
    return entities.broker_entities(Catalog.from_folder(spark, snapshot))


def _detailed_hits(
    spark: SparkSession, snapshot: str, keywords: Sequence[str], set_id: int
) -> DataFrame:
    catalog, databases = open_catalog(spark, snapshot)
    return hits.detailed_hits(
        catalog, databases, keyword_list(keywords), [set_id]
    ).distinct()
