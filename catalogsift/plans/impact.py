"""Dependency and impact analysis jobs for changing, moving or removing database objects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from catalogsift.operators import dependencies, mentions
from catalogsift.operators.table_access import first_writes, count_table_accesses
from catalogsift.operators.write_order import find_write_order_conflicts
from catalogsift.plans.common import DEAD_LOCK
from catalogsift.sources.snapshot import Catalog, read_table
from catalogsift.sources.tables import save_table
from catalogsift.sources.workspace import new_temp_path


def object_references(
    spark: SparkSession, snapshot: str, *, output: str | None = None
) -> DataFrame:
    """Count references between objects within each database and save the result."""
    references_df = mentions.find_object_references(
        Catalog.from_folder(spark, snapshot)
    )
    return save_table(references_df, output or new_temp_path(spark, "mentions"))


def unreferenced_objects(spark: SparkSession, snapshot: str) -> DataFrame:
    """List cleanup candidates: tables, views and routines that no other definition references."""
    return mentions.find_unreferenced_objects(Catalog.from_folder(spark, snapshot))


def unresolved_references(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find two-part names that match no object, such as calls to dropped procedures."""
    return mentions.find_unresolved_references(Catalog.from_folder(spark, snapshot))


def references_broken_by_changes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find definitions that still reference an object dropped or renamed in the change log."""
    changes_df = read_table(spark, snapshot, "object_changes")
    return mentions.find_broken_references(
        Catalog.from_folder(spark, snapshot), changes_df
    )


def cross_database_references(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize cross-database references to review before migrating or retiring a database."""
    return mentions.find_cross_database_references(Catalog.from_folder(spark, snapshot))


def column_impact(
    spark: SparkSession, snapshot: str, *, keywords: Sequence[str] = DEAD_LOCK
) -> DataFrame:
    """List routines and views affected by changing a column whose name contains a keyword."""
    return mentions.find_column_references(
        Catalog.from_folder(spark, snapshot), keywords
    )


def table_access_matrix(spark: SparkSession, snapshot: str) -> DataFrame:
    """Show which definitions read, insert into, update or delete from each table or view."""
    return count_table_accesses(Catalog.from_folder(spark, snapshot))


def write_order_conflicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find definitions that write to two tables in opposite orders, a common cause of deadlocks.

    Order is based on each definition's first write to each table. Branches, transactions and
    calls are not analyzed.
    """
    return find_write_order_conflicts(
        first_writes(Catalog.from_folder(spark, snapshot))
    )


def impact_closure(
    spark: SparkSession, snapshot: str, *, keywords: Sequence[str] = DEAD_LOCK
) -> DataFrame:
    """List the transitive dependents of objects whose name contains a keyword."""
    catalog = Catalog.from_folder(spark, snapshot)
    seeds_df = mentions.find_objects_by_name(catalog, keywords)
    return dependencies.dependents(mentions.find_object_references(catalog), seeds_df)


def reference_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group objects into connected components that must be migrated or retired together."""
    catalog = Catalog.from_folder(spark, snapshot)
    return dependencies.connected_components(mentions.find_object_references(catalog))


def reference_cycles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find routines with circular dependencies, which cannot be changed independently."""
    return dependencies.rings(
        mentions.find_object_references(Catalog.from_folder(spark, snapshot))
    )


def redeploy_order(spark: SparkSession, snapshot: str) -> DataFrame:
    """Topologically sort objects into deployment waves, with dependencies first."""
    return dependencies.waves(
        mentions.find_object_references(Catalog.from_folder(spark, snapshot))
    )


def hit_importance(
    spark: SparkSession,
    snapshot: str,
    *,
    keywords: Sequence[str] = DEAD_LOCK,
    iterations: int = 20
) -> DataFrame:
    """Score objects whose name contains a keyword using PageRank on the reference graph."""
    catalog = Catalog.from_folder(spark, snapshot)
    hits_df = mentions.find_objects_by_name(catalog, keywords)
    return dependencies.importance(
        mentions.find_object_references(catalog), hits_df, iterations
    )
