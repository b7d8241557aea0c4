"""Load per-database exports and quarantine invalid lines.

Each line is validated independently. Spark's JSON reader is unsuitable: it coerces numbers to
strings, ignores trailing content after an object, and cannot distinguish malformed JSON from a type
mismatch. Lines are instead read as text and parsed into variants, which preserve each value's
original type.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from catalogsift.concurrency import run_concurrently
from catalogsift.functions.text import prevent_inlining
from catalogsift.sources import files
from catalogsift.sources.exports import PER_DATABASE_TABLES, get_combined_table
from catalogsift.sources.schemas import SCHEMAS
from catalogsift.sources.snapshot import escape_glob_path
from catalogsift.sources.tables import Table
from catalogsift.sources.workspace import stash

# MALFORMED: not exactly one complete JSON object. MISTYPED: a value does not fit its column type.
MALFORMED, MISTYPED = PROBLEMS = ("malformed", "mistyped")

_QUARANTINE = "quarantine"
_LINES_SCHEMA = "table_name string, db string, file string, line string"


def get_quarantine_table(spark: SparkSession, target: str) -> Table:
    """Return the table of lines rejected by `load_valid_lines`, with source and ``problem``."""
    return Table(spark, f"{target}/{_QUARANTINE}", f"{_LINES_SCHEMA}, problem string")


def load_valid_lines(
    spark: SparkSession,
    export_dir: str,
    target: str,
    tables: Iterable[str] = PER_DATABASE_TABLES,
) -> DataFrame:
    """Load valid export lines into combined tables under ``target`` and quarantine the rest.

    Returns one row per ``table_name`` and ``db``. ``lines`` is the input line count; ``loaded``,
    ``malformed`` and ``mistyped`` are counted from the written tables. ``chars`` is the total
    length of the loaded text, or of the names for tables without a ``text`` column.

    The files are read and parsed once. Validated lines are persisted on the executors' disks until
    the tables are written.
    """
    is_valid = F.isnull("problem")
    quarantine_cols = {
        name: F.when(~is_valid, F.col(name)) for name in ("file", "line")
    }
    raw_dfs = {table: read_export_lines(spark, export_dir, table) for table in tables}
    validated_dfs = {
        table: validate_lines(raw_dfs[table], table).withColumns(quarantine_cols)
        for table in raw_dfs
    }

    def load_table(name: str) -> DataFrame:
        table = get_combined_table(spark, target, name)
        table.replace(validated_dfs[name].filter(is_valid).select("db", "row.*"))
        char_count = F.length("text" if "text" in table.schema.names else "name").alias(
            "chars"
        )
        source_cols = F.lit(name).alias("table_name"), "db"
        return table.read().select(
            *source_cols, F.lit(True).alias("loaded"), char_count
        )

    quarantine = get_quarantine_table(spark, target)
    try:
        for df in validated_dfs.values():
            df.persist(StorageLevel.DISK_ONLY)
        # Load first to populate the cache; jobs started before then would each parse the lines.
        loaded_dfs = run_concurrently(spark, load_table, validated_dfs)
        validation_results = _union_by_name(
            df.drop("row") for df in validated_dfs.values()
        )
        quarantine.replace(validation_results.filter(~is_valid))
        counts = validation_results.groupBy("table_name", "db").agg(
            F.count("*").alias("lines")
        )
        input_counts = stash(counts, "line-counts")
    finally:
        for df in validated_dfs.values():
            df.unpersist()

    invalid_df = quarantine.read().withColumns(
        {p: F.col("problem") == p for p in PROBLEMS}
    )
    metrics = ("lines", "loaded", *PROBLEMS, "chars")
    totals = (
        F.zeroifnull(F.sum(F.col(name).cast("bigint"))).alias(name) for name in metrics
    )
    return (
        _union_by_name([input_counts, *loaded_dfs.values(), invalid_df])
        .groupBy("table_name", "db")
        .agg(*totals)
    )


def read_export_lines(spark: SparkSession, export_dir: str, table: str) -> DataFrame:
    """Read each raw ``line`` of a table's exports for all databases, with its source ``file``."""
    path = f"{escape_glob_path(export_dir)}/{table}"
    if (
        files.glob_paths(spark, path) != "{}"
        and files.glob_paths(spark, f"{path}/db=*") == "{}"
    ):
        return spark.createDataFrame([], _LINES_SCHEMA)
    return (
        spark.read.schema("value string, db string")
        .text(path, lineSep="\n")
        .select(
            F.lit(table).alias("table_name"),
            F.coalesce("db", F.lit("")).alias("db"),
            F.col("_metadata.file_path").alias("file"),
            F.col("value").alias("line"),
        )
    )


def validate_lines(lines: DataFrame, table: str) -> DataFrame:
    """Add a ``problem`` column (null for valid lines) and a ``row`` struct of parsed values.

    Missing fields are null, and fields outside the table's schema are ignored.
    """
    fields = [
        field for field in StructType.fromDDL(SCHEMAS[table]) if field.name != "db"
    ]
    # The parser stops after the first value, so wrap the line in an array followed by a sentinel.
    # If the sentinel is the second element, the line has no trailing content.
    sentinel = F.xxhash64("line")
    parsed = F.try_parse_json(
        F.concat(F.lit("["), "line", F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = F.try_variant_get("parsed", "$[1]", "bigint").eqNullSafe(sentinel)
    is_object = (
        is_single_value
        & F.is_valid_utf8("line")
        & F.ltrim("line", F.lit(" \t\r")).startswith("{")
    )
    problem = F.when(~is_object, MALFORMED).when(
        ~reduce(and_, map(_matches_field_type, fields)), MISTYPED
    )
    row = F.struct(*(_extract_field(field).alias(field.name) for field in fields))
    parsed_df = lines.withColumn("parsed", prevent_inlining(parsed))
    return parsed_df.withColumns({"problem": problem, "row": row}).drop("parsed")


def _extract_field(field: StructField, as_type: str | None = None) -> Column:
    path = f"$[0].{field.name}"
    return F.try_variant_get("parsed", path, as_type or field.dataType.simpleString())


def _matches_field_type(field: StructField) -> Column:
    actual_type = F.coalesce(
        F.schema_of_variant(_extract_field(field, "variant")), F.lit("VOID")
    )
    if field.dataType == StringType():
        return actual_type.isin("VOID", "STRING")
    return (actual_type == "VOID") | (
        (actual_type == "BIGINT") & _extract_field(field).isNotNull()
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
