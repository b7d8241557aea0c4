"""Search hits in long format: one row per match location and keyword.

Matching runs in the scan stage, so only ids, names and keywords are shuffled.
"""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogsift.functions.names import display_name, qualify_name
from catalogsift.operators.databases import DatabaseScope
from catalogsift.operators.entities import (
    PARENT_COLUMNS,
    broker_entities,
    exclude_system_objects,
    join_objects,
    join_parents,
)
from catalogsift.operators.matching import (
    Keywords,
    match_keywords,
    match_name,
    match_text,
)
from catalogsift.sources.schemas import NO_PARENT, OBJECT_KEY
from catalogsift.sources.snapshot import Catalog

# Match locations; the detailed search reports these in the ``set`` column.
BODY, NAME, COLUMN, BROKER = ALL_SETS = (1, 2, 3, 4)
SETS_BY_SCOPE = {"body": (BODY,), "both": ALL_SETS, "names": (NAME, COLUMN, BROKER)}

FLAT_ENTITY = ["db", "object_name", "type", "type_desc"]
DETAILED_ENTITY = [*FLAT_ENTITY, *PARENT_COLUMNS, "set"]


def text_hits(
    definitions: DataFrame, databases: DatabaseScope, keywords: Keywords
) -> DataFrame:
    """Return one row per ``db``, ``object_id`` and ``keyword`` found in the object's fragments."""
    matches = match_text(databases.with_rule(definitions), keywords)
    return matches.select(*OBJECT_KEY, "keyword").distinct()


def collect_keywords_by_object(
    definitions: DataFrame, databases: DatabaseScope, keywords: Keywords
) -> DataFrame:
    """Return one row per object with a text match; ``held`` is the sorted array of its keywords."""
    matches = match_text(databases.with_rule(definitions), keywords)
    return matches.groupBy(*OBJECT_KEY).agg(
        F.sort_array(F.collect_set("keyword")).alias("held")
    )


def searchable_values(catalog: Catalog, sets: Collection[int]) -> DataFrame:
    """Union fragments, object names and column names, reading only the requested sets.

    Columns: ``db``, ``object_id``, ``set``, ``column_name`` (null outside `COLUMN`), ``value``.
    """
    null_column_name = F.lit(None).cast("string")
    sources_by_set = {
        BODY: ("catalog_definitions", "text", null_column_name),
        NAME: ("catalog_objects", "name", null_column_name),
        COLUMN: ("catalog_columns", "name", F.col("name")),
    }
    branches = (
        catalog.table(table).select(
            *OBJECT_KEY,
            _set_column(set_id),
            name_col.alias("column_name"),
            F.col(value_col).alias("value")
        )
        for set_id, (table, value_col, name_col) in sources_by_set.items()
        if set_id in sets
    )
    return reduce(DataFrame.unionByName, branches)


def object_hits(
    catalog: Catalog,
    databases: DatabaseScope,
    keywords: Keywords,
    sets: Collection[int],
) -> DataFrame:
    """Return the distinct hits in `searchable_values`, with ``keyword`` replacing ``value``."""
    values = databases.with_rule(searchable_values(databases.pruning(catalog), sets))
    return match_keywords(
        values, "value", keywords, lowered=F.col("set") == BODY
    ).distinct()


def broker_hits(
    catalog: Catalog, databases: DatabaseScope, keywords: Keywords
) -> DataFrame:
    """Return one row per keyword found in each message type, contract or service name."""
    entities = broker_entities(databases.pruning(catalog))
    return match_name(databases.with_rule(entities), keywords).select(
        "db",
        F.col("name").alias("object_name"),
        F.lit("SB").alias("type"),
        "type_desc",
        _set_column(BROKER),
        "keyword",
    )


def flat_hits(
    catalog: Catalog,
    databases: DatabaseScope,
    keywords: Keywords,
    sets: Collection[int] = ALL_SETS,
) -> DataFrame:
    """Return flat search hits for the given sets, formatted by `shown_flat`."""
    return shown_flat(
        object_hits(catalog, databases, keywords, sets), databases.pruning(catalog)
    )


def detailed_hits(
    catalog: Catalog,
    databases: DatabaseScope,
    keywords: Keywords,
    sets: Collection[int] = ALL_SETS,
    include_system: bool = False,
) -> DataFrame:
    """Return detailed search hits for the given sets, as `DETAILED_ENTITY` and ``keyword``."""
    branches = []
    if set(sets) - {BROKER}:
        hits = object_hits(catalog, databases, keywords, sets)
        branches.append(
            to_detailed_hits(hits, databases.pruning(catalog), include_system)
        )
    if BROKER in sets:
        null_parent_columns = dict.fromkeys(PARENT_COLUMNS, F.lit(None).cast("string"))
        hits = broker_hits(catalog, databases, keywords).withColumns(
            null_parent_columns
        )
        branches.append(hits.select(*DETAILED_ENTITY, "keyword"))
    return reduce(DataFrame.unionByName, branches)


def shown_flat(found: DataFrame, catalog: Catalog) -> DataFrame:
    """Convert `object_hits` output to the `FLAT_ENTITY`, ``set`` and ``keyword`` columns.

    A column is reported as an entity named ``schema.owner.column``, so its hits count as `NAME`.
    Duplicate rows occur only when different objects have the same display values.
    """
    column_overrides = {
        "object_name": qualify_name("object_name", "column_name"),
        "type_desc": F.concat("type_desc", F.lit(" / COLUMN")),
        "set": _set_column(NAME),
    }
    hits = _override_set_columns(
        join_objects(found, catalog, "type_desc"), COLUMN, column_overrides
    )
    return hits.select(*FLAT_ENTITY, "set", "keyword")


def to_detailed_hits(
    found: DataFrame,
    catalog: Catalog,
    include_system: bool,
    parents: Catalog | None = None,
) -> DataFrame:
    """Convert `object_hits` output to the `DETAILED_ENTITY` and ``keyword`` columns.

    A column's parent is its owning object. Duplicate rows occur only when different objects have
    the same display values. ``parents`` is an optional smaller catalog for the parent lookup and
    must contain every parent. Only hits in objects that have a parent are shuffled to join it.
    """
    hits = join_objects(found, catalog, "type_desc", "parent_object_id")
    hits = exclude_system_objects(hits, include_system)
    if parents is None or parents is catalog:
        hits = _with_parents(hits, catalog)
    else:
        is_child = F.coalesce("parent_object_id", F.lit(NO_PARENT)) != NO_PARENT
        child_hits = _with_parents(hits.filter(is_child), parents)
        hits = child_hits.unionByName(hits.filter(~is_child), allowMissingColumns=True)
    name_overrides = {
        "object_name": display_name(F.col("type"), F.col("name"), F.col("object_name"))
    }
    column_overrides = {
        "object_name": F.col("column_name"),
        "type": F.lit("C"),
        "type_desc": F.lit("COLUMN"),
        **{name: F.col(name.removeprefix("parent_")) for name in PARENT_COLUMNS},
    }
    hits = _override_set_columns(
        _override_set_columns(hits, NAME, name_overrides), COLUMN, column_overrides
    )
    return hits.select(*DETAILED_ENTITY, "keyword")


def _with_parents(hits: DataFrame, parents: Catalog) -> DataFrame:
    # Column hits don't need their owner's parent, so salt that join key to avoid wide-table skew.
    salted_hits = _override_set_columns(
        hits, COLUMN, {"parent_object_id": F.xxhash64("object_id", "column_name")}
    )
    return join_parents(salted_hits, parents)


def _set_column(set_id: int) -> Column:
    return F.lit(set_id).cast("tinyint").alias("set")


def _override_set_columns(
    hits: DataFrame, set_id: int, overrides: dict[str, Column]
) -> DataFrame:
    """Override column values for the hits in the given set."""
    in_set = F.col("set") == set_id
    return hits.withColumns(
        {
            name: F.when(in_set, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
