"""Jobs that validate and run saved searches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsift.operators import saved_searches
from catalogsift.operators.databases import DETAILED, FLAT
from catalogsift.sources.schemas import SCHEMAS
from catalogsift.sources.snapshot import Catalog, read_table
from catalogsift.sources.tables import save_table
from catalogsift.sources.workspace import new_temp_path


def saved_searches_validate(
    spark: SparkSession, snapshot: str, *, output: str | None = None
) -> DataFrame:
    """Apply defaults to saved searches and quarantine invalid ones with their validation error."""
    result_df = saved_searches.validate_searches(
        read_table(spark, snapshot, "saved_searches")
    )
    save_table(
        result_df.filter(F.isnotnull("problem")),
        output or new_temp_path(spark, "rejected"),
    )
    return result_df.select(
        "search_id", "match_rule", "scope", "include_system", "problem"
    )


def database_list_items(spark: SparkSession, snapshot: str) -> DataFrame:
    """Parse each saved search's database list and flag items that match no searchable database."""
    return saved_searches.classify_list_items(
        read_table(spark, snapshot, "saved_searches"),
        read_table(spark, snapshot, "catalog_databases"),
    )


def saved_searches_databases(spark: SparkSession, snapshot: str) -> DataFrame:
    """Resolve the databases covered by each saved search."""
    return saved_searches.resolve_databases(
        read_table(spark, snapshot, "saved_searches"),
        read_table(spark, snapshot, "catalog_databases"),
    )


def saved_searches_run_flat(
    spark: SparkSession, snapshot: str, *, output: str | None = None
) -> DataFrame:
    """Run all valid flat searches in one catalog scan and save the results by search ID."""
    return _run_and_store(spark, snapshot, FLAT, output)


def saved_searches_run_detailed(
    spark: SparkSession, snapshot: str, *, output: str | None = None
) -> DataFrame:
    """Run all valid detailed searches in one catalog scan and save the results by search ID."""
    return _run_and_store(spark, snapshot, DETAILED, output)


def flat_pooled_report(
    spark: SparkSession,
    snapshot: str,
    *,
    for_keywords: Sequence[str] = (),
    match: str = "all",
    scope: str = "body",
    databases: str | None = None,
) -> DataFrame:
    """Build a ranked report for each valid flat search, pooling entities by name.

    If ``for_keywords`` is given, run a single ad hoc search (ID 0) with those keywords and the
    other options instead.
    """
    search_row = (0, FLAT, list(for_keywords), match, scope, False, databases)
    return _pooled_report(spark, snapshot, FLAT, search_row if for_keywords else None)


def detailed_pooled_report(
    spark: SparkSession,
    snapshot: str,
    *,
    for_keywords: Sequence[str] = (),
    match: str = "all",
    scope: str = "names",
    include_system: bool = False,
    databases: str | None = None,
) -> DataFrame:
    """Build a ranked report for each valid detailed search, pooling entities by name.

    If ``for_keywords`` is given, run a single ad hoc search (ID 0) with those keywords and the
    other options instead.
    """
    search_row = (
        0,
        DETAILED,
        list(for_keywords),
        match,
        scope,
        include_system,
        databases,
    )
    return _pooled_report(
        spark, snapshot, DETAILED, search_row if for_keywords else None
    )


def _pooled_report(
    spark: SparkSession, snapshot: str, profile: str, search_row: tuple | None
) -> DataFrame:
    if search_row is None:
        searches_df = read_table(spark, snapshot, "saved_searches")
    else:
        searches_df = spark.createDataFrame([search_row], SCHEMAS["saved_searches"])
        if error := saved_searches.validate_searches(searches_df).first().problem:
            raise ValueError(f"the search is not valid: {error}")
    catalog = Catalog.from_folder(spark, snapshot)
    return saved_searches.run_searches(
        catalog, searches_df, [profile], pool_names=True
    )[profile]


def _run_and_store(
    spark: SparkSession, snapshot: str, profile: str, output: str | None
) -> DataFrame:
    searches_df = read_table(spark, snapshot, "saved_searches")
    results = saved_searches.run_searches(
        Catalog.from_folder(spark, snapshot), searches_df, [profile]
    )
    path = output or new_temp_path(spark, f"{profile}-results")
    return save_table(
        results[profile], path, ["search_id"], sort_by=["db", "object_name"]
    )
