"""Process a stream of search requests."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsift.concurrency import run_concurrently
from catalogsift.operators.databases import DETAILED, FLAT, PROFILES
from catalogsift.operators.saved_searches import run_searches, validate_searches
from catalogsift.sources.schemas import SCHEMAS
from catalogsift.sources.snapshot import Catalog
from catalogsift.sources.tables import Table
from catalogsift.sources.workspace import scratch_scope
from catalogsift.streaming.feeds import StreamingPipeline, append_once, batch_label

_ENTITY_SCHEMA = (
    "search_id bigint, db string, object_name string, type string, type_desc string"
)
_PARENT_SCHEMA = "parent_object_name string, parent_type string, parent_type_desc string, set tinyint"
_MATCH_SCHEMA = "matched array<string>, score int"
_RESULT_SCHEMAS = {
    FLAT: f"{_ENTITY_SCHEMA}, {_MATCH_SCHEMA}",
    DETAILED: f"{_ENTITY_SCHEMA}, {_PARENT_SCHEMA}, {_MATCH_SCHEMA}",
}


def get_result_table(spark: SparkSession, folder: str, profile: str) -> Table:
    """Return the `answered_requests` result table for a profile, partitioned by ``search_id``."""
    path = f"{folder}/{profile}_results"
    return Table(
        spark, path, _RESULT_SCHEMAS[profile], ["search_id"], ["db", "object_name"]
    )


def answered_requests(
    requests: DataFrame, catalog: Catalog, folder: str
) -> StreamingPipeline:
    """Process each request once and log whether it was answered or rejected.

    All requests in a micro-batch share one catalog scan. Outcomes are written after results, so
    the results of a logged search are always available.
    """
    spark = requests.sparkSession
    request_log = Table(spark, f"{folder}/requests", SCHEMAS["saved_searches"])
    schema = "search_id bigint, status string, result_rows bigint, db_count bigint"
    outcomes = Table(spark, f"{folder}/outcomes", schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Read the requests back as a batch table to enable adaptive query execution.
        label = batch_label(batch_id)
        append_once(request_log, batch_df, batch_id)
        searches = validate_searches(request_log.read([label]))
        results = _write_search_results(searches, catalog, folder, label)
        append_once(outcomes, _summarize_outcomes(searches, results), batch_id)

    return StreamingPipeline(
        requests.dropDuplicates(["search_id"]), outcomes, write_batch, folder
    )


def _write_search_results(
    searches: DataFrame, catalog: Catalog, folder: str, label: str
) -> DataFrame:
    """Write any missing results for ``label``, then return each result's search ID and database."""
    spark = searches.sparkSession
    tables = {profile: get_result_table(spark, folder, profile) for profile in PROFILES}
    requested_profiles = (
        searches.filter(F.isnull("problem")).select("profile").distinct().collect()
    )
    if pending := [
        profile
        for (profile,) in requested_profiles
        if label not in tables[profile].labels()
    ]:
        with scratch_scope(spark):
            results = run_searches(catalog, searches, pending)
            run_concurrently(
                spark, lambda name: tables[name].append(results[name], label), pending
            )
    stored_results = (
        table.read([label]).select("search_id", "db") for table in tables.values()
    )
    return reduce(DataFrame.union, stored_results)


def _summarize_outcomes(searches: DataFrame, results: DataFrame) -> DataFrame:
    aggs = {"result_rows": F.count("*"), "db_count": F.count_distinct("db")}
    counts = results.groupBy("search_id").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    is_valid = F.isnull("problem")
    return searches.join(counts, "search_id", "left").select(
        "search_id",
        F.when(is_valid, "answered").otherwise("rejected").alias("status"),
        *(F.when(is_valid, F.coalesce(name, F.lit(0))).alias(name) for name in aggs),
    )
