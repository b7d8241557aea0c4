"""Inputs and defaults shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from catalogsift.operators.databases import (
    DatabaseScope,
    database_scope,
    exclude_system_databases,
)
from catalogsift.operators.matching import Keywords, keyword_table
from catalogsift.sources.snapshot import Catalog, read_table

DEAD_LOCK = ("dead", "lock")


def open_catalog(spark: SparkSession, snapshot: str) -> tuple[Catalog, DatabaseScope]:
    """Return a snapshot's catalog and its online user databases."""
    catalog = Catalog.from_folder(spark, snapshot)
    return catalog, database_scope(catalog.databases)


def watch_keywords(spark: SparkSession, snapshot: str) -> Keywords:
    """Load a snapshot's watchlist keywords and prepare them for matching."""
    return keyword_table(read_table(spark, snapshot, "watch_keywords"))


def user_definitions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read definition fragments for all user databases, including offline and uncatalogued ones."""
    return exclude_system_databases(read_table(spark, snapshot, "catalog_definitions"))
