"""Stored tables handle interrupted writes, reruns and edge-case values."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from catalogsift import Catalog
from catalogsift.operators.databases import database_scope
from catalogsift.operators.hit_store import AppendableHitTable, ResumableSearch
from catalogsift.operators.hits import text_hits
from catalogsift.operators.matching import keyword_list
from catalogsift.plans import change_log, hit_tables, saved, snapshots, watchlist
from catalogsift.sources.exports import (
    PER_DATABASE_TABLES,
    export_databases,
    get_combined_table,
)
from catalogsift.sources.snapshot import check_tables, escape_glob_path
from catalogsift.sources.tables import KeyedTable, LedgerTable, Table
from catalogsift.sources.workspace import (
    materialize_with_cleanup,
    new_temp_path,
    shared_folder,
    stash,
)
from tests.snapshots import BINARY_COLLATION, CASE_INSENSITIVE_COLLATION, SHOP

KEY_VALUE_SCHEMA = "key int, value int"


def pairs(spark, keys, value):
    return (
        spark.range(1).select(F.explode(F.lit(keys)), F.lit(value)).toDF("key", "value")
    )


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def read_parquet_bytes(table_dir):
    return {path: path.read_bytes() for path in Path(table_dir).rglob("*.parquet")}


def read_raw_parquet(spark, table_dir):
    return spark.read.parquet(escape_glob_path(table_dir)).drop("write")


def test_replace_supersedes_earlier_writes_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA)
    table.replace(pairs(spark, [1], 10))
    table.append(pairs(spark, [2], 20))
    table.replace(table.read().withColumn("value", F.col("value") + 1))
    assert collect_sorted_rows(table.read()) == [(1, 11), (2, 21)]
    replaced_rows = [
        pq.read_table(folder).to_pylist() for folder in table.unused_folders()
    ]
    assert replaced_rows == [[{"key": 1, "value": 10}], [{"key": 2, "value": 20}]]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path / "odd [name] {a,b}*", KEY_VALUE_SCHEMA)
    table.replace(pairs(spark, [1], 10))
    failing_df = pairs(spark, [2], 20).filter(F.assert_true(F.col("key") < 2).isNull())
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    table.append(pairs(spark, [3], 30))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(read_raw_parquet(spark, table.path))
        == [(1, 10), (3, 30)]
    )


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MAX_PATCHES", 3)
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    table.replace(pairs(spark, [1, 2, 3], 0))
    table.merge(pairs(spark, [2, 3, 4], 1), delete_when=F.col("key") == 3)
    table.merge(pairs(spark, [3, 4], 2), delete_when=F.col("key") == 4)
    pre_compaction_df = table.read()
    table.merge(pairs(spark, [1], 3))
    assert collect_sorted_rows(pre_compaction_df) == [(1, 0), (2, 1), (3, 2)]
    assert collect_sorted_rows(table.read()) == [(1, 3), (2, 1), (3, 2)]
    assert len(table.log.labels()) == 1


def test_rerun_overwrites_hit_table(spark, snapshot_of, tmp_path):
    snapshot = snapshot_of(**SHOP)
    hit_tables.flat_hits_store(spark, snapshot, output=str(tmp_path))
    hits_df = hit_tables.flat_hits_store(
        spark, snapshot, keywords=["sync"], output=str(tmp_path)
    )
    assert collect_sorted_rows(hits_df.select("db", "keyword")) == [
        ("audit", "sync"),
        ("shop", "sync"),
    ]
    assert {Path(file).parent.name for file in hits_df.inputFiles()} == {
        "db=audit",
        "db=shop",
    }
    assert collect_sorted_rows(
        read_raw_parquet(spark, tmp_path).select(*hits_df.columns)
    ) == collect_sorted_rows(hits_df)


@pytest.mark.parametrize(
    "job", [change_log.hits_refresh_from_changes, hit_tables.search_resume_after_stop]
)
def test_store_rejects_changed_keywords_or_databases(spark, snapshot_of, tmp_path, job):
    def run_job(**overrides):
        return collect_sorted_rows(
            job(spark, snapshot_of(**SHOP | overrides), output=str(tmp_path))
        )

    initial_rows = run_job()
    with pytest.raises(ValueError, match="differs in the keyword 'select'"):
        run_job(watch_keywords=[*SHOP["watch_keywords"], ("select",)])
    with pytest.raises(ValueError, match="differs in the database 'shop'"):
        run_job(
            catalog_databases=[
                ("shop", BINARY_COLLATION),
                *SHOP["catalog_databases"][1:],
            ]
        )
    assert run_job(watch_keywords=SHOP["watch_keywords"][::-1]) == initial_rows


def test_adding_keyword_leaves_stored_hits_unchanged(spark, shop, tmp_path):
    table = AppendableHitTable(spark, str(tmp_path))
    databases = database_scope(shop.databases)
    table.add_keywords(shop.definitions, databases, ["dead", "nowhere"])
    files_before = read_parquet_bytes(tmp_path)
    assert table.add_keywords(shop.definitions, databases, ["nowhere", "dead"]) == []
    assert read_parquet_bytes(tmp_path) == files_before
    assert table.add_keywords(shop.definitions, databases, ["dead", "lock"]) == ["lock"]
    assert files_before.items() < read_parquet_bytes(tmp_path).items()
    assert table.report().columns == [
        "db",
        "object_id",
        "dead",
        "lock",
        "nowhere",
        "score",
    ]


def test_crash_between_hit_and_ledger_writes_creates_no_duplicates(
    spark, shop, tmp_path, monkeypatch
):
    keywords = keyword_list(["dead", "lock"])
    assert (
        ResumableSearch(spark, str(tmp_path), shop, keywords).run(1, max_waves=1) == 2
    )

    original_append = Table.append

    def fail_ledger_append(table, df, label):
        if table.path.endswith("ledger"):
            raise InterruptedError
        original_append(table, df, label)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_ledger_append)
        ResumableSearch(spark, str(tmp_path), shop, keywords).run(1)

    assert collect_sorted_rows(read_raw_parquet(spark, tmp_path / "rows")) == [
        ("audit", 10, "lock")
    ]

    # Drop the completed database's definitions so its hits can only come from the stored table.
    remaining_catalog = shop.replacing(
        catalog_definitions=shop.definitions.filter("db <> 'audit'")
    )
    resumed_search = ResumableSearch(spark, str(tmp_path), remaining_catalog, keywords)
    assert sorted(row.db for row in resumed_search.pending().collect()) == [
        "shop",
        "strict",
    ]
    assert resumed_search.run() == 0
    expected_df = text_hits(shop.definitions, database_scope(shop.databases), keywords)
    assert collect_sorted_rows(resumed_search.hits()) == collect_sorted_rows(
        expected_df
    )


def test_staged_rows_survive_crash_after_ledger_write(spark, tmp_path):
    table = LedgerTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key int")
    table.rows.stage(pairs(spark, [1], 10), "step")
    table.ledger.append(pairs(spark, [1], 10).select("key"), "step")
    assert collect_sorted_rows(table.read()) == [(1, 10)]


def test_search_runs_in_multiple_batches_by_default(spark, shop, tmp_path):
    assert (
        ResumableSearch(spark, str(tmp_path), shop, keyword_list(["dead"])).run(
            max_waves=1
        )
        == 2
    )


def test_export_round_trip_is_lossless(spark, awkward, tmp_path):
    catalog = Catalog.from_folder(spark, awkward)
    export_dir = str(tmp_path / "exports")
    export_databases(spark, catalog, export_dir)
    snapshots.snapshot_folders_load(
        spark, export_dir, exported=True, output=str(tmp_path)
    )
    for table in PER_DATABASE_TABLES:
        loaded_df = get_combined_table(spark, str(tmp_path / "stacked"), table).read()
        assert collect_sorted_rows(loaded_df) == collect_sorted_rows(
            catalog.table(table)
        )
    assert not any(
        '"db":' in file.read_text("utf-8") for file in tmp_path.rglob("*.json")
    )


def test_wide_table_has_one_column_per_keyword(spark, snapshot_of, tmp_path):
    snapshot = snapshot_of(
        catalog_databases=[("shop", CASE_INSENSITIVE_COLLATION)],
        catalog_definitions=[("shop", 1, 1, "dead db")],
        watch_keywords=list(
            zip(["dead", "DEAD", "db", "kw_db", " a.b`[c]\\ ", "", "write"])
        ),
    )
    (row,) = watchlist.watchlist_matrix(spark, snapshot, output=str(tmp_path)).collect()
    assert row.flagged == ["", "kw_db", "DEAD", "kw_dead"]
    flag_columns = spark.read.parquet(*map(str, read_parquet_bytes(tmp_path))).columns[
        2:
    ]
    assert flag_columns == [
        "",
        " a.b`[c]\\ ",
        "kw_db",
        "DEAD",
        "kw_dead",
        "kw_kw_db",
        "write",
    ]


def test_invalid_rows_and_rejected_searches_are_stored(spark, snapshot_of, tmp_path):
    snapshot = snapshot_of(
        catalog_databases=[("shop", CASE_INSENSITIVE_COLLATION)],
        catalog_definitions=[("shop", 1, 1, "orphan")],
        saved_searches=[
            (1, "flat", ["dead"], None, None, None, None),
            (2, "detailed", ["dead"], None, None, None, None),
        ],
    )
    snapshots.snapshot_validate(spark, snapshot, output=str(tmp_path / "quarantine"))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "problem", "row"
    )
    assert collect_sorted_rows(quarantine_df) == [
        ("no_object", '{"db":"shop","object_id":1,"seq":1,"text":"orphan"}')
    ]
    saved.saved_searches_validate(spark, snapshot, output=str(tmp_path / "rejected"))
    rejected_df = spark.read.parquet(str(tmp_path / "rejected")).select(
        "search_id", "problem"
    )
    assert collect_sorted_rows(rejected_df) == [(1, "no_databases")]


def test_schema_check_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    invalid_df = spark.range(1).selectExpr("'shop' AS db", "'1' AS object_id")
    invalid_df.write.parquet(str(tmp_path / "catalog_columns.parquet"))
    with pytest.raises(ValueError, match="object_id is string.*name is missing"):
        check_tables(spark, str(tmp_path), ["catalog_columns"])


def test_materialize_removes_only_its_own_temp_tables(spark):
    existing_df = stash(pairs(spark, [1], 10), "earlier")
    result_df = materialize_with_cleanup(
        lambda: stash(existing_df.union(existing_df), "on-the-way").distinct(), "result"
    )
    assert (
        collect_sorted_rows(result_df) == collect_sorted_rows(existing_df) == [(1, 10)]
    )
    assert not list(Path(shared_folder(spark)).glob("on-the-way-*"))


def test_temp_path_is_under_checkpoint_dir(spark):
    assert new_temp_path(spark, "hits").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_replacing_selected_databases_does_not_rewrite_other_partitions(
    spark, snapshot_of, tmp_path
):
    def replace_hits(snapshot, **options):
        hits_df = hit_tables.hits_replace_databases(
            spark, snapshot, output=str(tmp_path), **options
        )
        return sorted(map(tuple, hits_df.collect()))

    assert {db for db, *_ in replace_hits(snapshot_of(**SHOP))} == {
        "audit",
        "shop",
        "strict",
    }
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    new_definitions = [
        ("shop", 1, 1, "dead"),
        ("audit", 10, 1, "cleaned up"),
        ("strict", 9, 1, "lock"),
    ]
    new_snapshot = snapshot_of(**SHOP | {"catalog_definitions": new_definitions})
    assert replace_hits(new_snapshot, databases=["SHOP", "audit"]) == [
        ("shop", 1, "dead"),
        ("strict", 1, "dead"),
        ("strict", 1, "lock"),
    ]
    assert mtimes_before == {path: path.stat().st_mtime_ns for path in mtimes_before}
