"""Incrementally update stored catalogs and hits from the change log.

Changes may be late, duplicated or out of order. Each store therefore tracks the last *version*
applied to each object, including drops, and applies only newer changes. The version is written
last, so a job that fails partway through reapplies the same changes on retry.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsift.operators.databases import DatabaseScope
from catalogsift.operators.hit_store import HIT_SCHEMA, record_or_validate_search_terms
from catalogsift.operators.hits import text_hits
from catalogsift.operators.matching import Keywords
from catalogsift.operators.texts import split_into_fragments
from catalogsift.sources.schemas import FRAGMENT_KEY, OBJECT_KEY, SCHEMAS
from catalogsift.sources.snapshot import Catalog
from catalogsift.sources.tables import KeyedTable
from catalogsift.sources.workspace import checkpoint

# Changes to an object are ordered by these columns.
VERSION_COLUMNS = ["changed_at", "change_id"]
VERSION_SCHEMA = "changed_at timestamp, change_id bigint"

_HIT_KEY = [*OBJECT_KEY, "keyword"]


def is_drop() -> Column:
    """Return whether a change deletes its object. All other actions are upserts."""
    return F.col("action") == "DROP"


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each object by version, using an aggregate instead of a sort."""
    value_columns = [name for name in changes.columns if name not in OBJECT_KEY]
    latest = F.max_by(F.struct(*value_columns), F.struct(*VERSION_COLUMNS)).alias(
        "latest"
    )
    return changes.groupBy(*OBJECT_KEY).agg(latest).select(*OBJECT_KEY, "latest.*")


def unapplied_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each object's latest change, unless ``applied`` has the same or a newer version."""
    applied_versions = applied.filter(F.isnotnull("change_id"))
    applied_versions = applied_versions.select(
        *OBJECT_KEY, F.struct(*VERSION_COLUMNS).alias("applied")
    )
    is_newer = F.isnull("applied") | (F.struct(*VERSION_COLUMNS) > F.col("applied"))
    return (
        latest_changes(changes)
        .join(applied_versions, OBJECT_KEY, "left")
        .filter(is_newer)
        .drop("applied")
    )


class CatalogStore:
    """Object and fragment tables, initialized from a snapshot and updated by merging changes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Open the store at ``path``, which need not exist yet."""
        objects_schema = (
            f"{SCHEMAS['catalog_objects']}, {VERSION_SCHEMA}, dropped boolean"
        )
        fragments_schema = f"{SCHEMAS['catalog_definitions']}, chars int"
        self._objects = KeyedTable(spark, f"{path}/objects", objects_schema, OBJECT_KEY)
        self._fragments = KeyedTable(
            spark, f"{path}/definitions", fragments_schema, OBJECT_KEY
        )

    def is_loaded(self) -> bool:
        """Return whether a snapshot has been fully loaded."""
        return self._objects.exists()

    def load(self, catalog: Catalog) -> None:
        """Overwrite the store with a snapshot."""
        initial_metadata = {
            "changed_at": F.lit(None).cast("timestamp"),
            "change_id": F.lit(None).cast("bigint"),
            "dropped": F.lit(False),
        }
        self._fragments.replace(_with_char_count(catalog.definitions))
        self._objects.replace(catalog.objects.distinct().withColumns(initial_metadata))

    def merge(self, changes: DataFrame) -> None:
        """Apply any subset of the change log. Drops do not cascade to child objects."""
        pending = checkpoint(unapplied_changes(changes, self._objects.read()))
        if not pending.isEmpty():
            self._fragments.merge(
                _with_char_count(split_into_fragments(pending)), delete_when=is_drop()
            )
            self._objects.merge(pending.withColumn("dropped", is_drop()))

    def objects(self) -> DataFrame:
        """Return the current objects, each with its last applied ``change_id``, if any."""
        return (
            self._objects.read().filter(~F.col("dropped")).drop("dropped", "changed_at")
        )

    def definitions(self) -> DataFrame:
        """Return the current definition fragments."""
        return self._fragments.read().drop("chars")

    def as_catalog(self, snapshot: Catalog) -> Catalog:
        """Return a searchable copy of the snapshot with the current objects and fragments."""
        return snapshot.replacing(
            catalog_objects=self.objects().drop("change_id"),
            catalog_definitions=self.definitions(),
        )

    def inventory(self) -> DataFrame:
        """Return each object with its count of distinct ``fragments`` and their total ``chars``."""
        sizes = (
            self._fragments.read()
            .select(*FRAGMENT_KEY, "chars")
            .distinct()
            .groupBy(*OBJECT_KEY)
            .agg(F.count("*").alias("fragments"), F.sum("chars").alias("chars"))
        )
        objects = self.objects().withColumn("type", F.rtrim("type"))
        with_sizes = objects.join(sizes, OBJECT_KEY, "left").fillna(
            0, ["fragments", "chars"]
        )
        return with_sizes.select(
            *objects.drop("change_id").columns, "fragments", "chars", "change_id"
        )


class IncrementalHitTable:
    """Stored text hits, updated from the change log by searching only the changed objects."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        databases: DatabaseScope,
        keywords: Keywords,
    ) -> None:
        """Open the table at ``path``. The databases and keywords must match those first used."""
        record_or_validate_search_terms(spark, path, databases, keywords)
        applied_schema = f"db string, object_id bigint, {VERSION_SCHEMA}"
        self._hits = KeyedTable(spark, f"{path}/hits", HIT_SCHEMA, _HIT_KEY)
        self._applied = KeyedTable(spark, f"{path}/applied", applied_schema, OBJECT_KEY)
        self._databases = databases
        self._keywords = keywords

    def is_loaded(self) -> bool:
        """Return whether a snapshot's hits have been fully loaded."""
        return self._hits.exists()

    def load(self, definitions: DataFrame) -> None:
        """Clear the applied versions and overwrite the table with a snapshot's hits."""
        self._applied.replace(self._applied.read().limit(0))
        self._hits.replace(text_hits(definitions, self._databases, self._keywords))

    def hits(self) -> DataFrame:
        """Return the current hits as ``db``, ``object_id`` and ``keyword``."""
        return self._hits.read()

    def refresh(self, changes: DataFrame) -> DataFrame:
        """Apply any subset of the change log, and report every hit as added, removed or kept.

        The report also includes the last ``change_id`` applied to each hit's object.
        """
        previous_hits = self.hits()
        in_scope = self._databases.restrict(changes).select(
            *OBJECT_KEY, *VERSION_COLUMNS, "action", "text"
        )
        pending = checkpoint(unapplied_changes(in_scope, self._applied.read()))
        if not pending.isEmpty():
            old_hits = previous_hits.join(pending, OBJECT_KEY, "left_semi")
            new_hits = text_hits(
                pending.filter(~is_drop()), self._databases, self._keywords
            )
            changed_hits = _diff_hits(old_hits, new_hits).filter(
                F.col("status") != "kept"
            )
            self._hits.merge(changed_hits, delete_when=F.col("status") == "removed")
            self._applied.merge(pending)
        applied = self._applied.read().select(*OBJECT_KEY, "change_id")
        return _diff_hits(previous_hits, self.hits()).join(applied, OBJECT_KEY, "left")


def _with_char_count(fragments: DataFrame) -> DataFrame:
    return fragments.withColumn("chars", F.length("text"))


def _diff_hits(old_hits: DataFrame, new_hits: DataFrame) -> DataFrame:
    combined = old_hits.withColumn("step", F.lit(-1)).unionByName(
        new_hits.withColumn("step", F.lit(1))
    )
    net_change = F.sum("step")
    status = (
        F.when(net_change > 0, "added")
        .when(net_change < 0, "removed")
        .otherwise("kept")
    )
    return combined.groupBy(*_HIT_KEY).agg(status.alias("status"))
