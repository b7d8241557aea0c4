"""Test that WARC archives round-trip exactly and deterministically. All pages are synthetic."""

import gzip
import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from catalogsift.llm.warc import read_archive, write_archive
from tests.llm.samples import LONG_DOCUMENTS, bag, generate_prose

SMALL_FILE_OPTIONS = {"shard_bytes": 20_000, "file_bytes": 4_000}
PAGES = [
    (n - 20, f"http://a.example/{n}", generate_prose(n % 70 if n % 3 else 0, 80))
    for n in range(120)
]
EDGE_CASE_PAGES = [
    *((page_id, "http://é.example/", "x" * 99) for page_id in (200, 201)),
    *((page_id, None, "é" * 50) for page_id in (203, 202, 202, None)),
    (204, "http://a.example/", None),
    (204, "http://a.example/", ""),
    (205, "http://a.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (2**63 - 1, "http://a.example/", LONG_DOCUMENTS[0][1]),
]


def create_pages_df(spark, rows):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    return pages_df.withColumns(
        dict.fromkeys(["key", "payload", "shard"], F.lit("clash"))
    )


def read_warc_files(folder):
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz*"))}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive [a b]")
    manifest_df = write_archive(
        create_pages_df(spark, PAGES), f"file://{folder}", **SMALL_FILE_OPTIONS
    )
    return folder, manifest_df.collect()


def test_round_trip_stores_duplicate_payloads_as_revisit_records(spark, tmp_path):
    rows = PAGES + EDGE_CASE_PAGES
    write_archive(
        create_pages_df(spark, rows),
        str(tmp_path),
        shard_bytes=200_000,
        file_bytes=4_000,
    )
    expected, first_id_by_payload = Counter(), {}
    for page_id, url, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        record_fields = "response", None, payload
        if payload in first_id_by_payload:
            record_fields = "revisit", first_id_by_payload[payload], None
        elif len(payload) >= 100:
            first_id_by_payload[payload] = page_id
        expected[
            page_id,
            url,
            *record_fields,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        ] += 1
    assert bag(read_archive(spark, str(tmp_path)).drop("file")) == expected


def test_files_are_ordered_size_limited_and_match_manifest(archive):
    folder, manifest = archive
    files = read_warc_files(folder)
    assert {entry.file: (entry.n_bytes, entry.sha256) for entry in manifest} == {
        name: (len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    }
    assert max(map(len, files.values())) <= SMALL_FILE_OPTIONS["file_bytes"]
    assert 2 < len({name.split("-")[1] for name in files}) < len(files)
    page_ids = [
        n
        for *_, first_id, last_id in sorted(manifest)
        for n in range(first_id, last_id + 1)
    ]
    assert page_ids == [page_id for page_id, _, _ in PAGES]


def test_record_ids_are_unique_and_revisits_reference_responses(archive):
    text = gzip.decompress(b"".join(read_warc_files(archive[0]).values())).decode()
    records = re.findall(r"WARC-Type: (\w+)\r\nWARC-Record-ID: (\S+)", text)
    type_by_id = {record_id: record_type for record_type, record_id in records}
    assert len(type_by_id) == len(records) == len(PAGES) + len(archive[1])
    assert {
        type_by_id[target_id]
        for target_id in re.findall(r"WARC-Refers-To: (\S+)", text)
    } == {"response"}


def test_rerun_after_failed_job_writes_identical_bytes(spark, archive, tmp_path):
    orphan_files = {
        "pages-00099-00000.warc.gz": b"torn",
        ".pages-00000-00000.warc.gz.0.open": b"torn",
    }
    for name in [*orphan_files, "pages-00000-00000.warc.gz"]:
        (tmp_path / name).write_bytes(b"torn")
    write_archive(
        create_pages_df(spark, PAGES[::-1]).repartition(5),
        str(tmp_path),
        **SMALL_FILE_OPTIONS,
    )
    assert read_warc_files(tmp_path) == read_warc_files(archive[0]) | orphan_files
    assert read_archive(spark, str(tmp_path)).count() == len(PAGES)


def test_committed_archive_is_not_overwritten(spark, archive):
    original_files = read_warc_files(archive[0])
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(create_pages_df(spark, PAGES[:1]), str(archive[0]))
    assert read_warc_files(archive[0]) == original_files


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda content: content.replace(b"the", b"thy"), "damaged"),
        (lambda content: b"", "manifest"),
    ],
)
def test_read_detects_corruption(spark, tmp_path, damage, complaint):
    write_archive(create_pages_df(spark, PAGES[:3]), str(tmp_path))
    (path,) = tmp_path.glob("*.warc.gz")
    # The file is corrupted on purpose.
    path.write_bytes(gzip.compress(damage(gzip.decompress(path.read_bytes()))))
    with pytest.raises(PythonException, match=complaint):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(create_pages_df(spark, []), str(tmp_path)).collect() == []
    assert read_archive(spark, str(tmp_path)).collect() == []


def test_target_shard_size_is_respected_with_many_shards(spark, tmp_path):
    rows = [(n, "http://a.example/", f"{n:0900}") for n in range(1, 120)]
    manifest_df = write_archive(
        create_pages_df(spark, rows), str(tmp_path), shard_bytes=3_000
    )
    assert [entry.n_pages for entry in sorted(manifest_df.collect())] == [2] + [3] * 39


def test_files_roll_over_within_shard_at_default_sizes(spark, tmp_path):
    rows = [
        (n, "http://a.example/", random.Random(n).randbytes(1 << 20).hex())
        for n in range(9)
    ]
    manifest = write_archive(create_pages_df(spark, rows), str(tmp_path)).collect()
    assert {entry.file for entry in manifest} == {
        f"pages-00000-0000{n}.warc.gz" for n in "01"
    }


def test_non_local_default_filesystem_raises_without_writing_locally(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.defaultFS", "viewfs://mounts/")
    session.conf.set("fs.viewfs.mounttable.mounts.linkFallback", f"file://{tmp_path}")
    with pytest.raises(ValueError, match="viewfs://mounts/"):
        write_archive(create_pages_df(session, PAGES), f"{tmp_path}/archive")
    assert not list(tmp_path.iterdir())
