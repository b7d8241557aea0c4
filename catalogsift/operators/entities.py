"""Resolve ids to the names, types and parents shown in reports.

Lookup tables are deduplicated before joining, so duplicates on both sides cannot cause fan-out.
Adaptive query execution picks the tables to broadcast and splits skewed partitions. It cannot split
the partitions of a bucketed objects table, so its hot keys (hubs) are looked up separately.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogsift.functions.names import qualify_name
from catalogsift.sources.schemas import NO_PARENT, OBJECT_KEY
from catalogsift.sources.snapshot import Catalog

SYSTEM_TABLE = "S"
PARENT_COLUMNS = ["parent_object_name", "parent_type", "parent_type_desc"]

# Maps each broker table to the type description reported for its entities.
BROKER_KINDS = {
    "broker_message_types": "SB_MESSAGE_TYPE",
    "broker_contracts": "SB_CONTRACT",
    "broker_services": "SB_SERVICE",
}


def distinct_objects(catalog: Catalog, *columns: str) -> DataFrame:
    """Return deduplicated objects with their key and ``columns``; ``type`` is right-trimmed."""
    trimmed = catalog.objects.withColumn("type", F.rtrim("type"))
    return trimmed.select(*OBJECT_KEY, *columns).distinct()


def distinct_schemas(catalog: Catalog) -> DataFrame:
    """Return deduplicated schemas with their key, and their name aliased to ``schema``."""
    return catalog.schemas.select(
        "db", "schema_id", F.col("name").alias("schema")
    ).distinct()


def join_schemas(objects: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``object_name``, formatted as ``schema.name``; objects without a schema are dropped."""
    joined = objects.join(distinct_schemas(catalog), ["db", "schema_id"])
    return joined.withColumn("object_name", qualify_name("schema", "name")).drop(
        "schema"
    )


def named_objects(catalog: Catalog, *columns: str) -> DataFrame:
    """Return objects that have a schema, with ``name``, ``object_name`` and the given columns."""
    return join_schemas(
        distinct_objects(catalog, "schema_id", "name", *columns), catalog
    )


def join_objects(df: DataFrame, catalog: Catalog, *columns: str) -> DataFrame:
    """Add ``name``, ``object_name``, ``type`` and the given columns of each row's object.

    Rows with no matching object or schema are dropped.
    """

    def get_objects(source: Catalog) -> DataFrame:
        return distinct_objects(source, "schema_id", "name", "type", *columns)

    return join_schemas(_look_up(df, catalog, get_objects, "inner"), catalog)


def join_parents(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Left join `PARENT_COLUMNS` on ``parent_object_id``, leaving unavailable values null."""

    def get_parents(source: Catalog) -> DataFrame:
        return distinct_objects(source, "schema_id", "name", "type", "type_desc").toDF(
            "db",
            "lookup_id",
            "parent_schema_id",
            "parent_name",
            "parent_type",
            "parent_type_desc",
        )

    schemas = distinct_schemas(catalog).toDF("db", "parent_schema_id", "parent_schema")
    has_parent = F.col("parent_object_id") != NO_PARENT
    parent_cols = {
        "parent_object_name": F.when(
            has_parent, qualify_name("parent_schema", "parent_name")
        ),
        "parent_type": F.when(has_parent, F.col("parent_type")),
        "parent_type_desc": F.when(has_parent, F.col("parent_type_desc")),
    }
    return (
        _look_up(
            df.withColumn("lookup_id", parent_join_key()), catalog, get_parents, "left"
        )
        .join(schemas, ["db", "parent_schema_id"], "left")
        .withColumns(parent_cols)
        .drop("lookup_id", "parent_schema_id", "parent_schema", "parent_name")
    )


def parent_join_key() -> Column:
    """Return the parent id, or the object's own id to avoid skew, as most have no parent."""
    return F.coalesce(F.nullif("parent_object_id", F.lit(NO_PARENT)), "object_id")


def exclude_system_objects(df: DataFrame, include_system: bool = False) -> DataFrame:
    """Filter out system tables unless ``include_system`` is set."""
    return df if include_system else df.filter(F.col("type") != SYSTEM_TABLE)


def object_directory(catalog: Catalog) -> DataFrame:
    """Return every reportable object, with its own and its parent's names as shown in reports."""
    objects = join_parents(
        named_objects(catalog, "type", "type_desc", "parent_object_id"), catalog
    )
    return objects.select(
        *OBJECT_KEY, "object_name", "type", "type_desc", *PARENT_COLUMNS
    )


def column_directory(catalog: Catalog) -> DataFrame:
    """Return every reportable column, with the name and type of the object it belongs to."""
    columns = catalog.columns.select(
        *OBJECT_KEY, F.col("name").alias("column_name")
    ).distinct()
    joined = join_objects(columns, catalog)
    return joined.select(*OBJECT_KEY, "column_name", "object_name", "type")


def broker_entities(catalog: Catalog) -> DataFrame:
    """Union message types, contracts and services as ``db``, ``name`` and ``type_desc`` rows."""
    entity_dfs = (
        catalog.table(table).select("db", "name", F.lit(type_desc).alias("type_desc"))
        for table, type_desc in BROKER_KINDS.items()
    )
    return reduce(DataFrame.unionByName, entity_dfs)


def _look_up(
    df: DataFrame,
    catalog: Catalog,
    build_lookup: Callable[[Catalog], DataFrame],
    how: str,
) -> DataFrame:
    """Inner or left join to an object lookup table whose first two columns are the join key."""
    objects = build_lookup(catalog)
    join_key = objects.columns[:2]
    attributes = F.struct(*objects.columns[2:])
    if catalog.hubs is None:
        return df.join(objects, join_key, how)

    hub_catalog = catalog.replacing(catalog_objects=catalog.hubs)
    hubs = build_lookup(hub_catalog).select(*join_key, attributes.alias("hub"))
    bucketed = objects.select(
        "db", F.col(join_key[1]).alias("bucket_key"), attributes.alias("stored")
    )
    # Rows matched by the broadcast join need no bucket lookup, so salt their key to avoid skew.
    bucket_key = F.when(F.isnull("hub"), F.col(join_key[1])).otherwise(
        F.xxhash64(*df.columns)
    )
    joined = (
        df.join(F.broadcast(hubs), join_key, "left")
        .withColumn("bucket_key", bucket_key)
        .join(bucketed, ["db", "bucket_key"], "left")
        .withColumn("found", F.coalesce("hub", "stored"))
    )
    result = joined.filter(F.isnotnull("found")) if how == "inner" else joined
    return result.select(*join_key, *df.drop(*join_key).columns, "found.*")
