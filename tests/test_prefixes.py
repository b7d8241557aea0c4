"""The prefix bitmap has no false negatives, even when saturated, and few false positives."""

import random

import pytest
from pyspark.sql import functions as F

from catalogsift.operators import screens
from catalogsift.operators.screens import candidate_substrings
from catalogsift.plans.indexes import name_dictionary_search
from catalogsift.plans.indexes_sql import NAME_DICTIONARY_SEARCH
from tests.comparing import assert_same_result, run_sql


def collect_likely_substrings(spark, texts, literals):
    texts_df = spark.createDataFrame(list(enumerate(texts)), "number int, value string")
    literals_df = spark.createDataFrame(list(zip(literals)), "value string")
    return [tuple(row) for row in candidate_substrings(texts_df, literals_df).collect()]


def held(texts, literals):
    non_null_texts = [
        (number, text) for number, text in enumerate(texts) if text is not None
    ]
    return {
        (number, literal)
        for number, text in non_null_texts
        for literal in literals
        if literal in text
    }


@pytest.mark.parametrize("cells", [40, screens.MAX_BITMAP_CELLS])
def test_candidates_have_no_false_negatives_or_duplicates(spark, monkeypatch, cells):
    monkeypatch.setattr(screens, "MAX_BITMAP_CELLS", cells)
    rng = random.Random(cells)

    def generate_strings(count, max_length):
        lengths = (rng.randint(1, max_length) for _ in range(count))
        return ["".join(rng.choices("aab %_\0\né🔒", k=length)) for length in lengths]

    texts = [None, "", *generate_strings(100, 40), "", "b" * 100_000 + "a b", None]
    literals = {"", "b" * 127 + "a", *generate_strings(300, 7)}
    candidates = collect_likely_substrings(spark, texts, [*literals, None])
    assert len(candidates) == len(set(candidates))
    assert held(texts, literals) <= set(candidates)
    assert all(substring in texts[number] for number, substring in candidates)


@pytest.mark.parametrize(
    ("texts", "literals"),
    [([], ["a"]), (["a"], []), ([None, ""], ["a"]), (["a", "b"], ["ab"])],
)
def test_no_candidates_for_empty_input_or_across_rows(spark, texts, literals):
    assert collect_likely_substrings(spark, texts, literals) == []


def test_million_literals_use_single_pass_with_few_false_positives(spark, capsys):
    literals_df = spark.range(1_000_000).select(
        F.format_string("order %d (old)", "id").alias("value")
    )
    text = F.format_string("select [order %d (old)] from t", F.col("id") * 100)
    candidates_df = candidate_substrings(
        spark.range(20_000).withColumn("value", text), literals_df
    )
    candidates_df.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan

    expected = {(number, f"order {number * 100} (old)") for number in range(10_000)}
    actual = set(map(tuple, candidates_df.collect()))
    assert expected <= actual and len(actual) < 1.05 * len(expected)


def test_saturated_bitmaps_do_not_change_name_search_results(
    spark, data_folder, monkeypatch
):
    monkeypatch.setattr(screens, "MAX_BITMAP_CELLS", 32)
    sample_path = str(data_folder / "sf0.01")
    result_df = name_dictionary_search(spark, sample_path)
    assert_same_result(result_df, run_sql(sample_path, NAME_DICTIONARY_SEARCH))
