"""Bucketed storage for a snapshot's objects, to avoid shuffling them on every search.

Every search joins each hit to its object and then to that object's parent. With the objects
bucketed by the join key, only the hits are shuffled.

Spark cannot split a skewed join with a bucketed table, and one object may own a third of all
columns or child objects. Objects with skewed keys are therefore also stored in ``hubs`` and
broadcast. Each owns more than half an average bucket's worth of those rows, so there are fewer than
``2 * num_buckets`` of them. Definitions and columns are not bucketed, because a single task would
then read all rows for a skewed key.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsift.sources.builds import Builds
from catalogsift.sources.schemas import NO_PARENT, OBJECT_KEY, SCHEMAS
from catalogsift.sources.snapshot import Catalog, escape_glob_path

_OBJECTS_SCHEMA = SCHEMAS["catalog_objects"]


class BucketedObjects:
    """A snapshot's deduplicated objects, stored in sorted buckets for reuse across sessions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Open the store at ``path``, which need not be built yet."""
        self._spark = spark
        self.builds = Builds(spark, path)

    def build(self, catalog: Catalog, num_buckets: int | None = None) -> None:
        """Write the objects as the latest build, by default one bucket per shuffle partition."""
        if num_buckets is None:
            num_buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        if num_buckets < 1:
            raise ValueError("buckets must be at least 1")
        objects = catalog.objects.distinct().repartition(num_buckets, *OBJECT_KEY)
        with self.builds.new() as build_dir, self._passing_name() as table:
            writer = objects.write.bucketBy(num_buckets, *OBJECT_KEY).sortBy(
                *OBJECT_KEY
            )
            writer.saveAsTable(table, "parquet", path=f"{build_dir}/objects")
            skewed_keys = F.broadcast(_find_skewed_keys(catalog, num_buckets))
            self._spark.table(table).join(skewed_keys, OBJECT_KEY).write.parquet(
                f"{build_dir}/hubs"
            )
            self._spark.sql(f"SELECT {num_buckets} AS buckets").write.parquet(
                f"{build_dir}/layout"
            )

    def attach(self, catalog: Catalog) -> Catalog:
        """Return a copy of ``catalog`` that reads its objects from the latest bucketed build."""
        build_dir = self.builds.latest()
        key_cols = ", ".join(OBJECT_KEY)
        (num_buckets,) = self._read(build_dir, "layout", "buckets int").first()
        with self._passing_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_OBJECTS_SCHEMA}) USING parquet CLUSTERED BY ({key_cols})"
                f" SORTED BY ({key_cols}) INTO {num_buckets} BUCKETS LOCATION :folder",
                {"folder": f"{build_dir}/objects"},
            )
            objects = self._spark.table(table)
        bucketed_catalog = catalog.replacing(catalog_objects=objects)
        return Catalog(
            bucketed_catalog.table, hubs=self._read(build_dir, "hubs", _OBJECTS_SCHEMA)
        )

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing for named tables. Dropping an external table keeps its files.
        """
        table = f"catalogsift_objects_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _read(self, build_dir: str, table: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            f"{escape_glob_path(build_dir)}/{table}"
        )


def _find_skewed_keys(catalog: Catalog, num_buckets: int) -> DataFrame:
    children = catalog.objects.filter(F.col("parent_object_id") != NO_PARENT)
    parent_keys = catalog.columns.select(*OBJECT_KEY).union(
        children.select("db", "parent_object_id")
    )
    is_skewed = F.col("count") > parent_keys.count() / (2 * num_buckets)
    return parent_keys.groupBy(*OBJECT_KEY).count().filter(is_skewed).drop("count")
