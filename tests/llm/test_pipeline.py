"""Tests for the corpus pipeline, with cases targeting each stage. All PII is synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from catalogsift.sources.workspace import stash
from tests.llm.samples import (
    LONG_DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    bag,
    create_documents_df,
    make_near_duplicate,
    plain_ids,
    generate_prose,
)

BENCHMARK_ITEM = generate_prose(50, 14)
SAMPLE_DOCUMENTS = [
    (1, generate_prose(1, 200)),
    (2, generate_prose(2, 200)),
    (3, generate_prose(3, 60) + " write to kim [at] example [dot] org"),
    (10, generate_prose(10, 80).replace(" ", "$$$ ")),
    (20, generate_prose(1, 200)),
    (21, make_near_duplicate(generate_prose(2, 200), 0, 2)),
    (30, f"{generate_prose(30, 40)} {BENCHMARK_ITEM} {generate_prose(31, 40)}"),
]


def create_corpus(spark, data_dir, rows):
    documents_df = create_documents_df(
        spark, rows, "kept", "row", "key", "spans", "offset"
    )
    documents_df = documents_df.withColumn("n_chars", F.length("text").cast("long"))
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    documents_df = create_corpus(
        spark, tmp_path, SAMPLE_DOCUMENTS + EDGE_CASE_DOCUMENTS + LONG_DOCUMENTS
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    removed_ids = {}
    for name, stage in filter_stages:
        filtered_df = stash(stage(spark, documents_df, str(tmp_path)), name)
        assert filtered_df.dtypes == documents_df.dtypes
        removed_ids[name] = {
            doc_id
            for (doc_id,) in bag(documents_df, "doc_id") - bag(filtered_df, "doc_id")
        }
        documents_df = filtered_df
    assert removed_ids == {
        "quality_rules": {10, 900, 901, 902, 905, 911, 912, None, -(2**63)},
        "near_duplicates": {20, 21, 903},
        "decontamination": {30},
        "personal_data": set(),
    }
    redacted = generate_prose(3, 60) + " write to [EMAIL]"
    assert list(bag(documents_df.filter("doc_id = 3"), "text", "n_chars")) == [
        (redacted, len(redacted))
    ]

    expected_token_counts = Counter()
    for row in documents_df.collect():
        expected_token_counts[row.doc_id] += len(plain_ids(row.text)) + 1
    packed_df = packing_stage(spark, documents_df, str(tmp_path))
    assert (
        dict(packed_df.groupBy("doc_id").sum("length").collect())
        == expected_token_counts
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_DOCUMENTS + LONG_DOCUMENTS, []], ids=["odd", "empty"]
)
@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_handle_unfiltered_input(spark, tmp_path, name, rows):
    documents_df = create_corpus(spark, tmp_path, rows).drop("n_chars")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, str(tmp_path))
    if name == "packing":
        assert bag(result_df.filter("piece = 0"), "doc_id") == bag(
            documents_df, "doc_id"
        )
    else:
        duplicates = (
            [(903, generate_prose(903, 40))] if name == "near_duplicates" else []
        )
        assert result_df.dtypes == documents_df.dtypes
        assert bag(result_df, "doc_id", "text") == Counter(rows) - Counter(duplicates)


@pytest.mark.parametrize(
    ("rows", "packed"), [(SAMPLE_DOCUMENTS, {1, 2, 3}), ([], set())]
)
def test_pipeline_end_to_end(spark, tmp_path, rows, packed):
    create_corpus(spark, tmp_path, rows)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == packed
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)
