"""Tests for each corpus job's output on the sample tables against SQL or Python references."""

import hashlib
import re
import subprocess
import sys
import zlib
from collections import Counter
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from catalogsift.llm import jobs, jobs_sql
from catalogsift.llm.personal_data import KINDS
from tests.comparing import assert_same_result, run_sql
from tests.llm import brute_force
from tests.llm.samples import bag, plain_ids


def read_rows(data_dir, table="documents"):
    ids, values, *_ = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict().values()
    return list(zip(ids, values))


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_warc_round_trip(spark, data_folder):
    sample_dir = str(data_folder / "sf0.001")
    expected = run_sql(sample_dir, jobs_sql.WARC_ROUND_TRIP, ["pages"])
    assert_same_result(jobs.warc_round_trip(spark, sample_dir), expected)


def test_near_duplicates(spark, data_folder):
    sample_dir = str(data_folder / "sf0.01")
    expected = run_sql(sample_dir, jobs_sql.NEAR_DUPLICATES, ["documents"])
    assert_same_result(jobs.near_duplicates(spark, sample_dir), expected)


def test_quality_rules_keep_high_quality_documents_passing_base_rules(
    spark, data_folder
):
    sample_dir = str(data_folder / "sf0.001")
    texts = dict(read_rows(sample_dir))
    labels = dict(read_rows(sample_dir, "labels"))
    for doc_id, *counts, base_failed, is_kept, _ in jobs.quality_rules(
        spark, sample_dir
    ).collect():
        assert tuple(counts) == brute_force.quality_counts(texts.pop(doc_id))
        assert base_failed == (counts[0] < 20 or 100 * counts[-1] > 30 * counts[0])
        assert is_kept == (not base_failed and labels.get(doc_id, is_kept))
    assert not texts


def test_personal_data(spark, data_folder):
    sample_dir = str(data_folder / "sf0.001")
    texts = dict(read_rows(sample_dir))
    for doc_id, *counts, digest, spans in jobs.personal_data(
        spark, sample_dir
    ).collect():
        plain_spans = list(brute_force.find_plain_identifiers(texts.pop(doc_id)))
        serialized = [":".join(map(str, span)) for span in plain_spans]
        assert counts == [
            sum(span[0] == kind for span in plain_spans) for kind in KINDS
        ]
        assert digest == sha256(",".join(serialized).encode()) and set(
            serialized
        ) <= set(spans.split(","))
    assert not texts


def test_packing_is_within_one_percent_of_lower_bound(spark, data_folder):
    sample_dir = str(data_folder / "sf0.001")
    total_tokens = sum(len(plain_ids(text)) + 1 for _, text in read_rows(sample_dir))
    pieces_df = jobs.packed_sequences(spark, sample_dir)
    sequence_lengths = dict(pieces_df.groupBy("sequence_id").sum("length").collect())
    assert (
        sum(sequence_lengths.values()) == total_tokens
        and max(sequence_lengths.values()) <= 1024
    )
    assert len(sequence_lengths) <= ceil(1.01 * total_tokens / 1024)


def test_filtered_urls(spark, tmp_path):
    urls = [
        "http://a.example/",
        "http://a.example/ok",
        "http://b.example/1",
        "http://b.example/2",
    ]
    pq.write_table(
        pa.table({"page_id": range(4), "url": urls}), tmp_path / "pages.parquet"
    )
    pq.write_table(pa.table({"url": urls[3:]}), tmp_path / "block_list.parquet")
    result_df = jobs.filtered_urls(
        spark, str(tmp_path), allow=["a.example/ok"], block=["A.example"]
    )
    assert [row.verdict for row in sorted(result_df.collect())] == [
        "block",
        "allow",
        "allow",
        "block",
    ]


def test_url_verdicts(spark, data_folder):
    sample_dir = str(data_folder / "sf0.01")
    expected = brute_force.classify_urls(read_rows(sample_dir, "pages"))
    assert bag(jobs.url_verdicts(spark, sample_dir)) == expected
    assert {row[3:] for row in expected} >= {
        (None, "block", True),
        (None, "allow", False),
    }


def test_repeated_spans(spark, data_folder):
    sample_dir = str(data_folder / "sf0.001")
    expected = brute_force.find_repeated_spans(read_rows(sample_dir), 50)
    assert bag(jobs.repeated_spans(spark, sample_dir)) == Counter(
        (doc_id, size, size - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, size, spans, deduplicated in expected
    )


def test_quality_scores_on_held_out_labels(spark, data_folder):
    sample_dir = str(data_folder / "sf0.01")
    labels = dict(read_rows(sample_dir, "labels"))
    rows = jobs.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        predictions = [
            r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_quality_scores_ignore_held_out_labels_language_and_source(
    spark, data_folder, tmp_path
):
    sample_dir = data_folder / "sf0.001"
    labels, documents = (
        pq.read_table(sample_dir / f"{name}.parquet").to_pydict()
        for name in ("labels", "documents")
    )
    held_out = [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels["doc_id"]]
    labels["quality"] = [
        label ^ flip for label, flip in zip(labels["quality"], held_out)
    ]
    documents |= {name: documents[name][::-1] for name in ("lang", "source")}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(pa.table(documents), tmp_path / "documents.parquet")
    scores, altered_scores = (
        bag(jobs.quality_scores(spark, str(path))) for path in (sample_dir, tmp_path)
    )
    assert any(held_out) and altered_scores == scores


def test_token_lengths_with_custom_limits_and_quantiles(spark, data_folder):
    sample_dir = str(data_folder / "sf0.001")
    lengths = np.sort([len(plain_ids(text)) for _, text in read_rows(sample_dir)])
    cutoffs = [(None, 512), (0.5, lengths[len(lengths) // 2 - 1]), (1.0, lengths[-1])]
    assert bag(
        jobs.token_lengths(spark, sample_dir, limits=[512], shares=[0.5, 1])
    ) == Counter(
        (limit, sum(lengths > limit), lengths.clip(max=limit).sum(), quantile)
        for quantile, limit in cutoffs
    )


def test_token_lengths(spark, data_folder):
    sample_dir = str(data_folder / "sf0.001")
    histogram = dict(
        jobs.token_lengths(spark, sample_dir).select("n_tokens", "n_docs").collect()
    )
    assert histogram == Counter(
        len(plain_ids(text)) for _, text in read_rows(sample_dir)
    )


def test_benchmark_overlap(spark, data_folder):
    sample_dir = str(data_folder / "sf0.001")
    expected = brute_force.compute_contamination(
        read_rows(sample_dir), read_rows(sample_dir, "benchmark")
    )
    assert bag(
        jobs.benchmark_overlap(spark, sample_dir).drop("n_near_items")
    ) == Counter(
        (
            *counts,
            len(items),
            sha256(",".join(sorted(map(str, items))).encode()),
            contaminated,
        )
        for *counts, contaminated, items in expected
    )


def test_whitened_embeddings(spark, data_folder, tmp_path):
    rows = read_rows(data_folder / "sf0.001", "embeddings")
    rows += [(1000 + i, rows[0][1]) for i in range(200)]
    ids, vectors = zip(*rows, (-1, None), (-2, [None] * 64), (-3, [float("nan")] * 64))
    embeddings = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    actual = (
        jobs.whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: actual[name].to_numpy().reshape(-1, 4) for name in actual.column_names
    }

    points = np.floor(256 * np.array([vector for _, vector in sorted(rows)])).astype(
        np.int64
    )
    unique_points = np.unique(points, axis=0)
    variances, axes = np.linalg.eigh(np.cov(unique_points.T, bias=True))
    whitened = (
        (points - unique_points.mean(axis=0))
        @ axes[:, :-5:-1]
        / np.sqrt(variances[:-5:-1])
    )
    deviations = np.square(len(unique_points) * points - unique_points.sum(axis=0)).sum(
        axis=1
    )
    assert (actual["component"] == [1, 2, 3, 4]).all() and (
        actual["n"] == len(unique_points)
    ).all()
    assert (actual["deviation"].T == deviations).all() and actual[
        "identity_error"
    ].max() < 1e-12
    signs = np.sign(whitened[0] * actual["whitened"][0])
    assert actual["whitened"] == pytest.approx(whitened * signs, abs=1e-10)
    assert actual["explained"][0] == pytest.approx(
        variances[:-5:-1] / variances.sum(), rel=1e-12
    )


def test_spelling_variants(spark, data_folder):
    sample_dir = str(data_folder / "sf0.001")
    corpus_text = " ".join(
        text.encode().lower().decode() for _, text in read_rows(sample_dir)
    )
    word_counts = Counter(re.findall("[a-zÀ-ÿ]+", corpus_text))
    vocabulary = {
        word: n for word, n in word_counts.items() if len(word) >= 6 and n >= 5
    }
    assert bag(
        jobs.spelling_variants(spark, sample_dir)
    ) == brute_force.find_spelling_groups(vocabulary)


def test_language_predictions_are_accurate_without_label_leakage(
    spark, data_folder, tmp_path
):
    documents = pq.read_table(data_folder / "sf0.01" / "documents.parquet").to_pydict()
    labels = dict(zip(documents["doc_id"], documents["lang"]))
    rows = sorted(jobs.languages(spark, str(data_folder / "sf0.01")).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for lang in set(labels.values()):
        predictions = [
            row.lang_pred for row in rows if row.held_out and labels[row.doc_id] == lang
        ]
        assert predictions.count(lang) >= 0.9 * len(predictions) > 0

    masked_labels = labels | {row.doc_id: "other" for row in rows if row.held_out}
    altered = documents | {
        "lang": list(masked_labels.values()),
        "source": documents["source"][::-1],
    }
    pq.write_table(pa.table(altered), tmp_path / "documents.parquet")
    assert sorted(jobs.languages(spark, str(tmp_path)).collect()) == rows


def test_cli_help_lists_job_options(pytestconfig):
    command = [sys.executable, "-m", "catalogsift.llm", "near_duplicates", "--help"]
    assert "--threshold" in subprocess.check_output(
        command, cwd=pytestconfig.rootpath, text=True
    )
