"""Streaming results match batch results regardless of arrival order or interruptions."""

import random
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from catalogsift.operators import matching
from catalogsift.plans import streams, streams_sql
from catalogsift.plans.common import DEAD_LOCK, open_catalog, watch_keywords
from catalogsift.sources.snapshot import read_stream
from catalogsift.sources.tables import Table
from catalogsift.streaming.changes import (
    change_alerts,
    current_matches,
    daily_counts,
    with_keyword_flags,
)
from catalogsift.streaming.fragments import build_completed_matches_pipeline
from catalogsift.streaming.requests import answered_requests
from tests.comparing import assert_same_result, run_sql
from tests.snapshots import SHOP, generate_edge_case_tables, write_table

# Each stream's source table and the reference SQL for its expected final result.
STREAMS = {
    "fragments": ("catalog_definitions", streams_sql.STREAM_DEFINITION_SEARCH),
    "alerts": ("object_changes", streams_sql.STREAM_CHANGE_ALERTS),
    "matches": ("object_changes", streams_sql.STREAM_CURRENT_MATCHES),
    "counts": ("object_changes", streams_sql.STREAM_DAILY_KEYWORD_COUNTS),
    "requests": ("saved_searches", streams_sql.STREAM_SAVED_SEARCHES),
}


def build_pipeline(name, stream_df, snapshot, output_dir):
    catalog, databases = open_catalog(stream_df.sparkSession, snapshot)
    keywords = watch_keywords(stream_df.sparkSession, snapshot)
    return {
        "fragments": lambda: build_completed_matches_pipeline(
            stream_df, catalog, DEAD_LOCK, output_dir
        ),
        "alerts": lambda: change_alerts(stream_df, databases, keywords, output_dir),
        "matches": lambda: current_matches(stream_df, databases, DEAD_LOCK, output_dir),
        "counts": lambda: daily_counts(
            stream_df, databases, [*DEAD_LOCK, "nolock"], output_dir
        ),
        "requests": lambda: answered_requests(stream_df, catalog, output_dir),
    }[name]()


def write_input_batch(input_dir, table, batch_number, rows):
    (input_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    write_table(
        input_dir / f"{table}.parquet" / f"part-{batch_number}.parquet", table, rows
    )


def crash_after_writing(pipeline):
    def write_batch(batch_df, batch_id):
        pipeline.write_batch(batch_df, batch_id)
        raise InterruptedError("stopped before the batch was committed")

    with pytest.raises(StreamingQueryException, match="stopped before"):
        replace(pipeline, write_batch=write_batch).catch_up()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_rows_duplicates_and_crash(
    spark, awkward, tmp_path, together, name
):
    def run_stream(name):
        table, reference_sql = STREAMS[name]
        input_dir = tmp_path / name / "inbox"
        output_dir = str(tmp_path / name / "output")
        rows = generate_edge_case_tables()[table]
        random.Random(2).shuffle(rows)
        midpoint = len(rows) // 2

        write_input_batch(input_dir, table, 0, rows[:midpoint])
        crash_after_writing(
            build_pipeline(
                name, read_stream(spark, input_dir, table), awkward, output_dir
            )
        )
        write_input_batch(input_dir, table, 1, rows[midpoint:] + rows[: midpoint // 2])
        result_df = build_pipeline(
            name, read_stream(spark, input_dir, table), awkward, output_dir
        ).catch_up()
        if name == "matches":
            result_df = with_keyword_flags(result_df, DEAD_LOCK)
        return result_df, run_sql(awkward, reference_sql)

    assert_same_result(*together(run_stream))


def test_match_is_written_when_last_keyword_arrives(spark, shop, tmp_path):
    matches_per_batch = []
    for batch_number, text in enumerate(["dead", "lock", "deadlock"]):
        write_input_batch(
            tmp_path,
            "catalog_definitions",
            batch_number,
            [("shop", 5, batch_number + 1, text)],
        )
        fragments_df = read_stream(spark, tmp_path, "catalog_definitions")
        matches_df = build_completed_matches_pipeline(
            fragments_df, shop, DEAD_LOCK, str(tmp_path / "output")
        ).catch_up()
        matches_per_batch.append([row.object_name for row in matches_df.collect()])
    assert matches_per_batch == [[], ["dbo.two_parts"], ["dbo.two_parts"]]


def test_job_resumes_backlog_from_failed_batch(
    spark, snapshot_of, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    shutil.copytree(
        snapshot_of(**SHOP), input_dir, ignore=shutil.ignore_patterns("*definitions*")
    )
    for object_id in (1, 2, 3):
        write_input_batch(
            input_dir,
            "catalog_definitions",
            object_id,
            [("shop", object_id, 1, "deadlock")],
        )
    original_append, attempts = Table.append, []

    def fail_second_append(table, df, label):
        attempts.append(label)
        if len(attempts) == 2:
            raise InterruptedError("stopped in the backlog")
        original_append(table, df, label)

    monkeypatch.setattr(Table, "append", fail_second_append)
    with pytest.raises(StreamingQueryException, match="stopped in the backlog"):
        streams.stream_definition_search(
            spark, str(input_dir), files_per_batch=1, output=output_dir
        )
    result_df = streams.stream_definition_search(
        spark, str(input_dir), files_per_batch=1, output=output_dir
    )
    assert sorted(row.object_id for row in result_df.collect()) == [1, 2, 3]
    assert attempts == ["batch0", "batch1", "batch1", "batch2"]


def test_alerts_resume_when_keywords_exceed_automaton_limit(
    spark, awkward, tmp_path, monkeypatch
):
    table, reference_sql = STREAMS["alerts"]
    rows = generate_edge_case_tables()[table]
    output_dir = str(tmp_path / "output")
    write_input_batch(tmp_path, table, 0, rows[:200])
    build_pipeline(
        "alerts", read_stream(spark, tmp_path, table), awkward, output_dir
    ).catch_up()
    monkeypatch.setattr(matching, "MAX_AUTOMATON_KEYWORDS", 5)
    write_input_batch(tmp_path, table, 1, rows[100:])
    alerts_df = build_pipeline(
        "alerts", read_stream(spark, tmp_path, table), awkward, output_dir
    ).catch_up()
    assert_same_result(alerts_df, run_sql(awkward, reference_sql))


def test_saved_search_stream_cleans_up_temp_tables(
    spark, snapshot_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "catalogsift.sources.workspace.shared_folder", lambda _: str(tmp_path)
    )
    snapshot = snapshot_of(
        **SHOP, saved_searches=[(1, "flat", ["dead"], None, None, None, "shop")]
    )
    output_dir = str(Path(snapshot, "output"))
    (result,) = streams.stream_saved_searches(
        spark, snapshot, output=output_dir
    ).collect()
    assert result.result_rows == 4 and not list(tmp_path.iterdir())
