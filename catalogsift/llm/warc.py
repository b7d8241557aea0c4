"""Read and write web pages as a sharded WARC archive.

Output files are byte-identical for the same pages, regardless of input order or partitioning. Each
file is written to a temporary path and renamed on completion, so task retries and speculative
execution are safe. The manifest is committed last and is the only source of truth for readers.
"""

import hashlib
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from catalogsift.llm.columns import text_or_empty
from catalogsift.llm.warc_records import (
    build_info_record,
    build_page_record,
    read_pages,
)
from catalogsift.operators.skew import join_salted, with_range_slice
from catalogsift.sources.files import qualify_path
from catalogsift.sources.snapshot import escape_glob_path
from catalogsift.sources.workspace import stash

MANIFEST = "manifest"
MIN_REVISIT_BYTES = 100
SHARD_BYTES = 32 << 20
FILE_BYTES = 8 << 20

_BATCH_BYTES = 8 << 20
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_pages": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
    }
)

_Row = dict[str, Any]
_Records = Iterator[tuple[int | None, bytes]]


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    date: str = "1970-01-01T00:00:00Z",
    shard_bytes: int = SHARD_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write a record for each row's ``page_id``, ``url`` and ``html``, and return the manifest.

    Each task writes one shard: an id range with ``shard_bytes`` of payload, to within one page.
    Files are limited to ``file_bytes`` after compression, except that an oversized page gets its
    own file. Identical payloads of at least `MIN_REVISIT_BYTES` are deduplicated: the page with the
    smallest id is a response record and the others are revisit records. All records use ``date``.
    ``folder`` is resolved like any Spark path and must not already contain a manifest.

    Null html is written as an empty payload, and null ids sort last. A null or empty URL reads back
    as null, and spaces and control characters in URLs are percent-encoded. Duplicate rows and ids
    each get a record, with one response per deduplicated payload. Other columns are ignored. Empty
    input produces no WARC files.

    Raises:
        ValueError: If the folder is on a file system that ``pyarrow.fs`` cannot open.
    """
    folder = _resolve_folder(pages.sparkSession, folder)
    keyed_pages = _with_sort_key(pages)
    page_metadata = stash(keyed_pages.drop("payload"), "warc-keys")
    boundaries = _compute_shard_boundaries(page_metadata, shard_bytes)

    @F.arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            entries = _write_shard(
                _build_records(shard_rows, date), folder, shard, date, file_bytes
            )
            yield pa.RecordBatch.from_pylist(list(entries), _MANIFEST_SCHEMA)

    # Sort each reference to an original ahead of its page to avoid shuffling the payloads twice.
    manifest = (
        keyed_pages.select("key", "page_id", "url", "payload")
        .unionByName(_find_revisit_originals(page_metadata), allowMissingColumns=True)
        .withColumn("shard", assign_shard("key"))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("key", F.isnull("original"))
        .mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )
    manifest.write.json(f"{folder}/{MANIFEST}")
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archive file, with its page count, size, SHA-256 and id range."""
    reader = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA))
    return reader.json(f"{escape_glob_path(folder)}/{MANIFEST}", mode="FAILFAST")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archived page, streamed from the files listed in the manifest.

    A revisit has a null ``payload``, with the size and digest of the page it ``refers_to``. Reading
    fails if a record does not match its digests or a file does not match the manifest.
    """
    folder = _resolve_folder(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(folder, entry)

    manifest = read_manifest(spark, folder)
    repartitioned = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(_PAGE_SCHEMA))


def _with_sort_key(pages: DataFrame) -> DataFrame:
    """Add a ``key`` that sorts by id and is shared only by duplicate rows."""
    unsigned_id = F.lpad(F.hex(F.col("page_id").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    content_hash = F.substring(F.sha2(F.concat_ws(" ", "digest", "url"), 256), 1, 32)
    payload = text_or_empty("html").cast("binary").alias("payload")
    return (
        pages.select(
            F.col("page_id").cast("long"), F.col("url").cast("string"), payload
        )
        .withColumns(
            {"digest": F.sha2("payload", 256), "size": F.octet_length("payload")}
        )
        .withColumn("key", F.concat(F.coalesce(unsigned_id, F.lit("~")), content_hash))
    )


def _find_revisit_originals(page_metadata: DataFrame) -> DataFrame:
    """Map each key with a duplicated payload to the first page with that payload."""
    eligible = page_metadata.where(F.col("size") >= MIN_REVISIT_BYTES)
    first_page = F.min(F.struct("key", "page_id", "url")).alias("original")
    originals = (
        eligible.groupBy("digest")
        .agg(first_page, F.count("*").alias("n"))
        .where(F.col("n") > 1)
    )
    duplicates = join_salted(
        eligible.select("digest", "key").distinct(), originals, ["digest"], ["key"]
    )
    return duplicates.select("key", "original")


def _compute_shard_boundaries(page_metadata: DataFrame, shard_bytes: int) -> list[str]:
    """Return the keys at which the cumulative size crosses a multiple of ``shard_bytes``.

    Spark's range partitioner uses random sampling. Exact sums make the boundaries deterministic
    for a given set of pages, and only one key per shard is collected to the driver.
    """
    page_sizes = page_metadata.select(
        "key", (F.col("size").cast("long") + MIN_REVISIT_BYTES).alias("size")
    )
    size = F.col("size")
    total_size = F.sum("size").alias("size")
    sliced = with_range_slice(page_sizes.groupBy("key").agg(total_size), [], ["key"])
    slice_offset = F.sum(size).over(Window.orderBy("slice")) - size
    offsets = (
        sliced.groupBy("slice")
        .agg(total_size)
        .select("slice", slice_offset.alias("offset"))
    )
    end_offset = F.col("offset") + F.sum(size).over(
        Window.partitionBy("slice").orderBy("key")
    )
    with_offsets = sliced.join(offsets, "slice").withColumn("end", end_offset)
    boundary_keys = with_offsets.where(F.col("end") % shard_bytes < size).select("key")
    return sorted(boundary_keys.toArrow()["key"].to_pylist())


def _build_records(rows: Iterable[_Row], date: str) -> _Records:
    for key, key_rows in groupby(rows, itemgetter("key")):
        original, copy_index = None, 0
        for row in key_rows:
            if row["original"]:
                original = row["original"]
                continue
            is_original = original is None or (original["key"], 0) == (key, copy_index)
            yield row["page_id"], build_page_record(
                row, copy_index, None if is_original else original, date
            )
            copy_index += 1


def _write_shard(
    records: _Records, folder: str, shard: int, date: str, file_bytes: int
) -> Iterator[_Row]:
    fs, root = _get_filesystem(folder)
    fs.create_dir(root)
    for name, file_records in groupby(
        _with_file_names(records, shard, date, file_bytes), itemgetter(0)
    ):
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}.open"
        info_record = build_info_record(name, date)
        entry = {"file": name, "n_pages": 0}
        digest = hashlib.sha256(info_record)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as out:
            out.write(info_record)
            for _, page_id, record in file_records:
                out.write(record)
                digest.update(record)
                entry.setdefault("first_page_id", page_id)
                entry.update(last_page_id=page_id, n_pages=entry["n_pages"] + 1)
            entry.update(n_bytes=out.tell(), sha256=digest.hexdigest())
        fs.move(temp_path, f"{root}/{name}")
        yield entry


def _with_file_names(
    records: _Records, shard: int, date: str, file_bytes: int
) -> Iterator[tuple[str, int | None, bytes]]:
    """Assign each record a file name, rolling over to a new file when the record does not fit."""
    file_index, remaining_bytes = 0, 0
    for page_id, record in records:
        if len(record) > remaining_bytes:
            name = f"pages-{shard:05}-{file_index:05}.warc.gz"
            file_index = file_index + 1
            remaining_bytes = file_bytes - len(build_info_record(name, date))
        remaining_bytes -= len(record)
        yield name, page_id, record


def _read_file(folder: str, entry: _Row) -> Iterator[pa.RecordBatch]:
    fs, root = _get_filesystem(folder)
    path = f"{root}/{entry['file']}"
    pages, buffered_bytes, n_pages = [], 0, 0
    with fs.open_input_stream(
        path, compression=None, buffer_size=1 << 20
    ) as compressed:
        for n_pages, page in enumerate(read_pages(compressed), 1):
            pages.append(page | {"file": entry["file"]})
            buffered_bytes += max(page["payload_bytes"], 1024)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)
                pages, buffered_bytes = [], 0
    if (n_pages, fs.get_file_info(path).size) != (entry["n_pages"], entry["n_bytes"]):
        raise ValueError(f"{entry['file']} is not the file that the manifest describes")
    yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)


def _resolve_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path, so that Spark and Arrow resolve the same location."""
    folder = qualify_path(spark, folder)
    try:
        _get_filesystem(folder)
    except (OSError, pa.ArrowException) as error:
        raise ValueError(
            f"archives need a folder that pyarrow.fs opens, not {folder}"
        ) from error
    return folder


def _get_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified folder."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", folder
    ).groups("")
    if scheme == "file":
        return LocalFileSystem(), path
    fs, bucket = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}"
    )
    return fs, bucket.rstrip("/") + path
