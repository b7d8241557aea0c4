"""Per-database exports: JSON Lines files under ``<table>/db=<database>/``.

Unlike delimited text, JSON encodes nulls, empty strings, padding, quotes and line breaks
unambiguously. The files have no ``db`` field; its value comes from the partition directory.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsift.concurrency import run_concurrently
from catalogsift.sources.schemas import SCHEMAS
from catalogsift.sources.snapshot import Catalog, escape_glob_path
from catalogsift.sources.tables import Table

PER_DATABASE_TABLES = (
    "catalog_definitions",
    "catalog_columns",
    "catalog_objects",
    "catalog_schemas",
    "broker_message_types",
    "broker_contracts",
    "broker_services",
)


def export_databases(
    spark: SparkSession,
    catalog: Catalog,
    export_dir: str,
    tables: Iterable[str] = PER_DATABASE_TABLES,
) -> None:
    """Export each table as JSON partitioned by ``db``. It must not already exist in ``export_dir``.

    Rows are rebalanced first, so small databases get one file and large ones get multiple writers.
    """

    def export_table(table: str) -> None:
        df = catalog.table(table).hint("rebalance", "db")
        df.write.partitionBy("db").json(f"{export_dir}/{table}")

    run_concurrently(spark, export_table, tables)


def read_database_exports(
    spark: SparkSession, export_dir: str, table: str
) -> DataFrame:
    """Read a table's exports for all databases into one DataFrame, failing on malformed lines."""
    reader = spark.read.schema(SCHEMAS[table]).option("mode", "FAILFAST")
    df = reader.json(f"{escape_glob_path(export_dir)}/{table}")
    return df.withColumn("db", F.coalesce("db", F.lit("")))


def load_exports(
    spark: SparkSession,
    export_dir: str,
    target: str,
    tables: Iterable[str] = PER_DATABASE_TABLES,
) -> dict[str, DataFrame]:
    """Load the exports into combined tables partitioned by ``db`` and return them keyed by name.

    Each input file already belongs to a single database, so no shuffle is needed.
    """

    def load_table(table: str) -> DataFrame:
        combined_table = get_combined_table(spark, target, table)
        combined_table.replace(read_database_exports(spark, export_dir, table))
        return combined_table.read()

    return run_concurrently(spark, load_table, tables)


def get_combined_table(spark: SparkSession, target: str, table: str) -> Table:
    """Return a handle to a combined table that `load_exports` writes under ``target``."""
    return Table(spark, f"{target}/{table}", SCHEMAS[table], partition_by=["db"])
