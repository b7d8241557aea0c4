"""Output tables with atomic writes, so an interrupted job never leaves a partial update.

A table is a folder with one plain Parquet subfolder per write, ``write=<number>-<label>``, so any
Parquet reader sees the current rows with ``write`` as a partition column. Writes are staged as
``_pending-*``, which readers ignore, and committed by renaming. Replaced writes are retained as
``_replaced-*``; nothing is ever deleted. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from catalogsift.sources import files
from catalogsift.sources.snapshot import escape_glob_path

WRITE_COLUMN = "write"
_FULL = "full"
_PATCH = "patch"
_DELETED_COLUMN = "is_deleted"
_VISIBLE, _PENDING, _REPLACED = _STATES = (
    f"{WRITE_COLUMN}=",
    "_pending-",
    "_replaced-",
)
_WRITE_PATH_PATTERN = re.compile(rf"/({'|'.join(_STATES)})(\d+)-(\w+)[,}}]")


class _Write(NamedTuple):
    number: int
    label: str
    state: str


class Table:
    """A Parquet table with atomic overwrite and append."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        """Define a table without writing any data.

        ``partition_by`` lists each write's partition columns, which must not contain nulls.
        ``sort_by`` range-partitions and sorts the rows, so a small output partition gets one file
        and a large one is split across many tasks.
        """
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._move(self._write(df, _FULL), _VISIBLE)
        self._hide_replaced()

    def append(self, df: DataFrame, label: str = "more") -> None:
        """Append rows under a label, which appears in `labels` once the write is committed."""
        self._move(self._write(df, _validate_label(label)), _VISIBLE)

    def stage(self, df: DataFrame, label: str) -> None:
        """Write rows that stay hidden until published. The label must not already be in use."""
        self._write(df, _validate_label(label))

    def publish(self, labels: Collection[str]) -> None:
        """Commit any pending writes with these labels. The writes must be fully staged."""
        for write in self._list(_PENDING):
            if write.label in labels:
                self._move(write, _VISIBLE)

    def labels(self) -> list[str]:
        """Return the labels of the table's current writes, oldest first."""
        return [write.label for write in self._current()]

    def read(
        self, labels: Collection[str] | None = None, with_write: bool = False
    ) -> DataFrame:
        """Read the table, optionally restricted to writes with the given labels.

        ``with_write`` adds the ``write`` column, whose values sort in write order.
        """
        schema = StructType(list(self.schema))
        if with_write:
            schema.add(WRITE_COLUMN, StringType())
        writes = [
            write
            for write in self._current()
            if labels is None or write.label in labels
        ]
        if not writes:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema)
        if with_write or len(writes) > 1:
            reader = reader.option("basePath", self.path)
        df = reader.parquet(
            *(escape_glob_path(self._folder(write)) for write in writes)
        )
        for name in self.partition_by:
            if schema[name].dataType == StringType():
                # Spark reads an empty-string partition value back as null.
                df = df.withColumn(name, F.coalesce(name, F.lit("")))
        return df if df.columns == schema.names else df.select(*schema.names)

    def unused_folders(self) -> list[str]:
        """List the folders of replaced and uncommitted writes, which a retention job may expire."""
        unused = set(self._list(*_STATES)) - set(self._current())
        return [self._folder(write) for write in sorted(unused)]

    def _write(self, df: DataFrame, label: str) -> _Write:
        if self.sort_by:
            sort_cols = [*self.partition_by, *self.sort_by]
            n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            df = df.repartitionByRange(n_partitions, *sort_cols).sortWithinPartitions(
                *sort_cols
            )
        number = max((write.number for write in self._list(*_STATES)), default=0) + 1
        write = _Write(number, label, _PENDING)
        df.write.partitionBy(*self.partition_by).parquet(self._folder(write))
        return write

    def _hide_replaced(self) -> None:
        for write in self._list(_VISIBLE)[:-1]:
            self._move(write, _REPLACED)

    def _move(self, write: _Write, state: str) -> None:
        files.rename(
            self.spark, self._folder(write), self._folder(write._replace(state=state))
        )

    def _current(self) -> list[_Write]:
        writes = self._list(_VISIBLE)
        start = max(
            (i for i, write in enumerate(writes) if write.label == _FULL), default=0
        )
        return writes[start:]

    def _list(self, *states: str) -> list[_Write]:
        pattern = f"{escape_glob_path(self.path)}/{{{','.join(states)}}}*"
        matches = re.findall(_WRITE_PATH_PATTERN, files.glob_paths(self.spark, pattern))
        return sorted(
            _Write(int(number), label, state) for state, number, label in matches
        )

    def _folder(self, write: _Write) -> str:
        return f"{self.path}/{write.state}{write.number:010d}-{write.label}"


class _WriteLog(Table):
    """The write log of a `KeyedTable`. Replaced writes stay in place for active readers."""

    def _hide_replaced(self) -> None:
        pass


class KeyedTable:
    """A merge-on-read table whose upserts and deletes scale with change size, not table size.

    A merge only appends a patch. Reads resolve each key to the latest write that contains it,
    and the table is compacted after `MAX_PATCHES` merges. The folder is therefore a write log
    and must be read through this class.
    """

    MAX_PATCHES = 24

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        """Define a table in which rows that share a ``key`` are replaced or deleted together."""
        fields = StructType.fromDDL(schema)
        self.columns = fields.fieldNames()
        self.key = list(key)
        self.log = _WriteLog(
            spark,
            path,
            StructType([*fields, StructField(_DELETED_COLUMN, BooleanType())]),
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.log.replace(df.select(*self.columns))

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self.log.labels())

    def merge(self, df: DataFrame, delete_when: Column | None = None) -> None:
        """Upsert ``df`` by key, treating rows that match ``delete_when`` as deletes."""
        is_deleted = (
            F.lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        )
        self.log.append(
            df.select(*self.columns, is_deleted.alias(_DELETED_COLUMN)), _PATCH
        )
        if self.log.labels().count(_PATCH) >= self.MAX_PATCHES:
            self.replace(self.read())

    def read(self) -> DataFrame:
        """Read the table with all patches applied."""
        base = self.log.read([_FULL]).select(*self.columns)
        if _PATCH not in self.log.labels():
            return base
        patches = self.log.read([_PATCH], with_write=True)
        latest_writes = patches.groupBy(*self.key).agg(
            F.max(WRITE_COLUMN).alias(WRITE_COLUMN)
        )
        upserts = patches.filter(~F.col(_DELETED_COLUMN)).join(
            latest_writes, [*self.key, WRITE_COLUMN], "left_semi"
        )
        return upserts.select(*self.columns).unionByName(
            base.join(latest_writes, self.key, "left_anti")
        )


class LedgerTable:
    """An incrementally written table with a ledger of the work completed by each step.

    A step's rows become visible only after its ledger entry is committed. A failure between the
    two writes discards the whole step, so retrying it does not create duplicates.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, ledger_schema: str
    ) -> None:
        """Define the data table and the ledger of completed work units."""
        self.rows = Table(spark, f"{path}/rows", schema)
        self.ledger = Table(spark, f"{path}/ledger", ledger_schema)

    def add_step(self, df: DataFrame, completed_units: DataFrame) -> None:
        """Stage a step's rows, record ``completed_units`` in the ledger, then publish the rows."""
        step_id = uuid.uuid4().hex
        self.rows.stage(df, step_id)
        self.ledger.append(completed_units, step_id)
        self.rows.publish([step_id])

    def finished(self) -> DataFrame:
        """Return the completed work units, including those that produced no rows."""
        return self.ledger.read()

    def read(self) -> DataFrame:
        """Read all completed steps, first publishing any interrupted after their ledger commit."""
        self.rows.publish(set(self.ledger.labels()))
        return self.rows.read()


def save_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = Table(df.sparkSession, path, df.schema, partition_by, sort_by)
    table.replace(df)
    return table.read()


def _validate_label(label: str) -> str:
    if label == _FULL or not label.isalnum():
        raise ValueError(f"a label is made of letters and digits, and is not {_FULL!r}")
    return label
