"""Data quality checks and search coverage metrics for a snapshot."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogsift.operators.databases import is_system_database
from catalogsift.operators.entities import (
    SYSTEM_TABLE,
    distinct_objects,
    distinct_schemas,
    parent_join_key,
)
from catalogsift.operators.skew import join_salted
from catalogsift.sources.schemas import FRAGMENT_KEY, OBJECT_KEY
from catalogsift.sources.snapshot import Catalog
from catalogsift.sources.workspace import stash

CHECKED_TABLES = ("catalog_objects", "catalog_definitions", "catalog_columns")


def find_invalid_rows(catalog: Catalog) -> DataFrame:
    """Return one row per distinct invalid row and ``problem`` in the checked tables.

    ``row`` is the full row as JSON and ``copies`` is the number of times it occurs. Fragments are
    checked using a hash of their text, and the text itself is fetched only for invalid ones.
    """
    hashed_definitions = catalog.definitions.withColumn("digest", F.xxhash64("text"))
    fragments = stash(hashed_definitions.drop("text"), "fragment-digests")
    invalid_fragments = stash(
        _check_orphans_and_duplicates(fragments, catalog), "bad-fragments"
    )
    texts = hashed_definitions.join(
        invalid_fragments, FRAGMENT_KEY, "left_semi"
    ).distinct()
    invalid_by_table = {
        "catalog_objects": _check_objects(catalog),
        "catalog_definitions": invalid_fragments.join(texts, [*FRAGMENT_KEY, "digest"]),
        "catalog_columns": _check_orphans_and_duplicates(catalog.columns, catalog),
    }
    quarantined = (
        invalid_df.select(
            F.lit(table).alias("table_name"),
            *OBJECT_KEY,
            "problem",
            "copies",
            F.to_json(F.struct(*catalog.table(table).columns)).alias("row"),
        )
        for table, invalid_df in invalid_by_table.items()
    )
    return reduce(DataFrame.unionByName, quarantined)


def problem_counts(invalid_df: DataFrame) -> DataFrame:
    """Count distinct invalid rows, or extra copies of duplicates, per table, object and problem."""
    weight = F.when(F.col("problem") == "repeated", F.col("copies") - 1).otherwise(1)
    grouped = invalid_df.groupBy("table_name", *OBJECT_KEY, "problem")
    return grouped.agg(F.sum(weight).alias("row_count"))


def coverage(catalog: Catalog) -> DataFrame:
    """Report whether the detailed search covers each database, with unreadable object counts."""
    text_flags = catalog.definitions.groupBy(*OBJECT_KEY).agg(
        F.bool_or(F.isnotnull("text")).alias("with_text"),
        F.bool_or(F.isnull("text")).alias("encrypted"),
    )
    objects = distinct_objects(catalog, "schema_id", "type").join(
        text_flags, OBJECT_KEY, "left"
    )
    counts = (
        _with_has_schema(objects, catalog)
        .groupBy("db")
        .agg(
            F.count("*").alias("objects"),
            F.count_if(~F.col("has_schema")).alias("without_schema"),
            F.count_if(F.col("type") == SYSTEM_TABLE).alias("system_tables"),
            F.count_if("with_text").alias("with_text"),
            F.count_if("encrypted").alias("encrypted"),
        )
    )
    status = (
        F.when(is_system_database("db"), "system")
        .when(F.isnull("collation_name"), "offline")
        .otherwise("searched")
    )
    known_databases = catalog.databases.select("db", status.alias("status"))
    return (
        known_databases.join(counts, "db", "full")
        .fillna("uncatalogued", "status")
        .fillna(0)
    )


def load_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Count rows, nulls and characters per table and database to reconcile a load with its source.

    Measures the ``text`` column if the table has one, and ``name`` otherwise.
    """
    length_dfs = (
        df.select(
            F.lit(table).alias("table_name"),
            "db",
            F.length("text" if "text" in df.columns else "name").alias("size"),
        )
        for table, df in tables.items()
    )
    return (
        reduce(DataFrame.unionByName, length_dfs)
        .groupBy("table_name", "db")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("size")).alias("null_values"),
            F.coalesce(F.sum("size"), F.lit(0)).alias("chars"),
        )
    )


def _check_objects(catalog: Catalog) -> DataFrame:
    parents = (
        distinct_objects(catalog)
        .toDF("db", "parent")
        .withColumn("has_parent", F.lit(True))
    )
    children = catalog.objects.withColumn("parent", parent_join_key())
    objects = _with_has_schema(_count_copies(children), catalog)
    flagged_df = join_salted(
        objects, parents, ["db", "parent"], ["object_id"], "left", among=children
    )
    return _apply_checks(
        flagged_df,
        catalog,
        no_parent=F.isnull("has_parent"),
        no_schema=~F.col("has_schema"),
    )


def _check_orphans_and_duplicates(df: DataFrame, catalog: Catalog) -> DataFrame:
    owners = distinct_objects(catalog).withColumn("has_object", F.lit(True))
    flagged_df = join_salted(
        _count_copies(df), owners, OBJECT_KEY, df.columns, "left", among=df
    )
    return _apply_checks(flagged_df, catalog, no_object=F.isnull("has_object"))


def _count_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def _apply_checks(df: DataFrame, catalog: Catalog, **checks: Column) -> DataFrame:
    """Return one row per input row and ``problem`` flagged by ``checks`` or the common checks."""
    checks |= {
        "repeated": F.col("copies") > 1,
        "unknown_database": F.isnull("has_database"),
    }
    problem = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    known_databases = catalog.databases.select("db", F.lit(True).alias("has_database"))
    df = df.join(known_databases, "db", "left")
    return df.withColumn("problem", problem).filter(F.isnotnull("problem"))


def _with_has_schema(objects: DataFrame, catalog: Catalog) -> DataFrame:
    joined = objects.join(distinct_schemas(catalog), ["db", "schema_id"], "left")
    return joined.withColumn("has_schema", F.isnotnull("schema")).drop("schema")
