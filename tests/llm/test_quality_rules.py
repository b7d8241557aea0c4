"""Test quality rules against a pure Python reference implementation."""

import random
import re
from collections import Counter

from catalogsift.llm.quality_rules import (
    QualityRule,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm import brute_force
from tests.llm.samples import (
    LONG_DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    bag,
    create_documents_df,
    get_physical_plan,
    generate_prose,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_counts_match_brute_force_for_random_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "a\n", "b\t", "\r\n", " \n", "#<", "😀 "]
    texts = ["".join(rng.choices(parts[: 3 + n % 6], k=n)) for n in range(120)]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS, *LONG_DOCUMENTS]
    quality_df = evaluate_quality(
        create_documents_df(spark, rows, "N_WORDS", "kept", "a.b`c")
    )
    expected = Counter(
        (doc_id, *brute_force.quality_counts(text or "")) for doc_id, text in rows
    )
    assert bag(quality_df, "doc_id", *COUNT_COLUMNS) == expected


def test_reports_failed_rules_by_name(spark):
    lines = [generate_prose(seed, 6) for seed in range(10)]
    repeated = generate_prose(20, 15)
    cases = {
        generate_prose(1, 20): [],
        generate_prose(1, 19): ["length"],
        f"{repeated} {repeated} x {generate_prose(21, 69)}": [],
        f"{repeated} {repeated} x {generate_prose(21, 68)}": ["repetition"],
        generate_prose(1, 30) + " " + "w" * 400: ["word_length"],
        generate_prose(1, 30) + " #######": ["symbols"],
        " ".join(f"word{n}" for n in range(30)): ["stop_words"],
        generate_prose(1, 30) + "\nagain" * 4: ["duplicate_lines"],
        "\n".join(f"• {line}" for line in lines): ["bullet_lines"],
        "...\n".join(lines): ["ellipsis_lines"],
        None: ["length"],
    }
    results = evaluate_quality(
        create_documents_df(spark, list(enumerate(cases)))
    ).collect()
    assert {row.text: row.failed_rules for row in results} == cases
    assert all(row.kept == (not row.failed_rules) for row in results)


def test_filtering_with_custom_rules_preserves_input_columns(spark):
    documents_df = create_documents_df(
        spark, EDGE_CASE_DOCUMENTS, "kept", "n_words", "document"
    )
    filtered_df = drop_low_quality(
        documents_df, [QualityRule("length", "n_words", at_least=1, at_most=1)]
    )
    assert list(bag(filtered_df)) == [(905, "one", "clash", "clash", "clash")]
    assert bag(drop_low_quality(documents_df, [])) == bag(documents_df)
    assert drop_low_quality(documents_df.limit(0)).collect() == []


def test_filter_tokenizes_once_without_shuffle_or_python_udf(
    spark, data_folder, capsys
):
    documents_df = spark.read.parquet(f"{data_folder}/sf0.001/documents.parquet")
    plan = get_physical_plan(drop_low_quality(documents_df), capsys)
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Exchange|Python|Arrow", plan)
