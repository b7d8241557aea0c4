"""Tests for loading exports with invalid lines, using synthetic, deliberately corrupted data."""

import pytest
from pyspark.errors import AnalysisException

from catalogsift.plans.snapshots import snapshot_folders_load
from catalogsift.sources.exports import get_combined_table
from catalogsift.sources.quarantine import (
    MALFORMED,
    MISTYPED,
    load_valid_lines,
    get_quarantine_table,
)
from tests.measuring import measure_bytes_read

TABLE = "catalog_definitions"
VALID_LINES = {
    '{"object_id":1,"seq":1,"text":" é\\n🔒 "}'.encode(): (1, 1, " é\n🔒 "),
    b'{"object_id":9223372036854775807,"seq":2,"text":""}': (2**63 - 1, 2, ""),
    b' {"text":null, "seq":3, "object_id":-3, "extra":[1]}\r': (-3, 3, None),
    b"{}": (None, None, None),
}
INVALID_LINES = {
    b'{"object_id":1,"seq":1,"text":"cut off"': MALFORMED,
    b'{"object_id":1,"seq":1,"text":"cut in}': MALFORMED,
    b'{"object_id":1}{"object_id":2}': MALFORMED,
    b'{"object_id":1},{"object_id":2}': MALFORMED,
    b'{"object_id":1},0] and more': MALFORMED,
    b'{"object_id":1,"text":"\xff"}': MALFORMED,
    b"{'object_id':1}": MALFORMED,
    b'[{"object_id":1}]': MALFORMED,
    b"null": MALFORMED,
    b"": MALFORMED,
    b'{"object_id":"n/a"}': MISTYPED,
    b'{"object_id":"7"}': MISTYPED,
    b'{"object_id":1.5}': MISTYPED,
    b'{"object_id":9223372036854775808}': MISTYPED,
    b'{"seq":2147483648}': MISTYPED,
    b'{"text":7}': MISTYPED,
    b'{"text":{"nested":true}}': MISTYPED,
}


def test_every_line_is_loaded_or_quarantined_verbatim(spark, tmp_path):
    lines = [
        *list(INVALID_LINES)[:5],
        *VALID_LINES,
        *list(INVALID_LINES)[5:],
        *VALID_LINES,
    ]
    for partition, content in {
        "db=007": lines,
        "db=a%2Cb c": list(VALID_LINES)[:1],
    }.items():
        (tmp_path / TABLE / partition).mkdir(parents=True)
        (tmp_path / TABLE / partition / "part.json").write_bytes(b"\n".join(content))
    target_path = str(tmp_path / "stacked")

    counts_df = load_valid_lines(spark, str(tmp_path), target_path, [TABLE])
    assert sorted(map(tuple, counts_df.collect())) == [
        (TABLE, "007", 25, 8, 10, 7, 10),
        (TABLE, "a,b c", 1, 1, 0, 0, 5),
    ]
    loaded = (
        get_combined_table(spark, target_path, TABLE)
        .read()
        .filter("db = '007'")
        .collect()
    )
    assert sorted((row[1:] for row in loaded), key=str) == sorted(
        [*VALID_LINES.values()] * 2, key=str
    )
    quarantine_df = get_quarantine_table(spark, target_path).read()
    quarantined = quarantine_df.selectExpr(
        "binary(line)", "problem", "db", "file"
    ).collect()
    assert {bytes(line): problem for line, problem, *_ in quarantined} == INVALID_LINES
    assert all(
        row.db == "007" and row.file.endswith("db=007/part.json") for row in quarantined
    )


def test_load_reads_files_once_and_releases_cache(metered, tmp_path):
    padded_line = b'{"object_id":1,"seq":1,"text":"ab"}' + b" " * 2000
    content = b"\n".join(
        [*[padded_line] * 1000, *VALID_LINES, *INVALID_LINES, *INVALID_LINES]
    )
    (tmp_path / TABLE / "db=shop").mkdir(parents=True)
    (tmp_path / TABLE / "db=shop" / "part.json").write_bytes(content)
    get_cached_rdds = metered.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())

    def load():
        return load_valid_lines(
            metered, str(tmp_path), f"{tmp_path}/stacked", [TABLE]
        ).collect()

    counts, bytes_read = measure_bytes_read(metered, load)
    assert list(map(tuple, counts)) == [(TABLE, "shop", 1038, 1004, 20, 14, 2005)]
    assert len(content) <= bytes_read < 1.5 * len(content)
    assert set(get_cached_rdds()) <= cached_before


def test_missing_export_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="does not exist"):
        load_valid_lines(spark, str(tmp_path), str(tmp_path / "stacked"), [TABLE])


def test_valid_and_empty_exports_leave_quarantine_empty(spark, snapshot_of):
    snapshot = snapshot_of(catalog_columns=[("", 1, "a\nb"), ("x", 1, "")] * 2)
    counts = snapshot_folders_load(spark, snapshot, quarantine=True).collect()
    assert sorted(row[1:] for row in counts) == [
        ("", 2, 2, 0, 0, 6),
        ("x", 2, 2, 0, 0, 0),
    ]
