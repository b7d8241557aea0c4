"""Snapshot readers. A snapshot is a folder with one ``<table>.parquet`` path per table."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from catalogsift.sources.schemas import SCHEMAS, check_schema


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a snapshot table (a Parquet file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        f"{escape_glob_path(folder)}/{table}.parquet"
    )


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a snapshot table as a stream of incoming Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source only accepts a single file if the path is a glob pattern.
    return reader.parquet(f"{escape_glob_path(folder)}/{{{table}}}.parquet")


def check_tables(spark: SparkSession, folder: str, tables: Iterable[str]) -> None:
    """Raise ``ValueError`` unless the stored tables have their declared columns and types."""
    for table in tables:
        check_schema(
            table,
            spark.read.parquet(f"{escape_glob_path(folder)}/{table}.parquet").schema,
        )


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


class Catalog:
    """The combined catalog tables of multiple databases, identified by the ``db`` column.

    Tables are loaded lazily, so a name search does not need the source text. Rows are raw and
    may include duplicates and dangling references.

    Attributes:
        hubs: For a bucketed objects table, a bounded set of skewed objects that have too many
            columns or children for a single task to look up.
    """

    def __init__(
        self, load_table: Callable[[str], DataFrame], hubs: DataFrame | None = None
    ) -> None:
        """Wrap a function that loads a table by name, such as ``spark.table``."""
        self.table = cache(load_table)
        self.hubs = hubs

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Catalog:
        """Create a catalog from a snapshot folder."""
        return cls(partial(read_table, spark, folder))

    def replacing(self, **tables: DataFrame) -> Catalog:
        """Return a copy of this catalog with the named tables overridden."""
        hubs = None if "catalog_objects" in tables else self.hubs
        return Catalog(
            lambda name: tables[name] if name in tables else self.table(name), hubs
        )

    @property
    def databases(self) -> DataFrame:
        """Database names and collations."""
        return self.table("catalog_databases")

    @property
    def schemas(self) -> DataFrame:
        """Schema IDs and names."""
        return self.table("catalog_schemas")

    @property
    def objects(self) -> DataFrame:
        """Tables, views, routines, constraints and other objects."""
        return self.table("catalog_objects")

    @property
    def definitions(self) -> DataFrame:
        """Source text in numbered fragments, which may be split mid-word."""
        return self.table("catalog_definitions")

    @property
    def columns(self) -> DataFrame:
        """Column names and the IDs of the objects they belong to."""
        return self.table("catalog_columns")
