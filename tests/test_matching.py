"""Every keyword matching strategy agrees with a reference regex implementation."""

import random
import re
import subprocess
import sys
import unicodedata

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from catalogsift.functions.automaton import _build_matcher
from catalogsift.functions.collation import (
    EXACT,
    IGNORE_ACCENTS,
    IGNORE_CASE,
    RULES,
    collation_rule,
)
from catalogsift.functions.grams import _build_segment_postings
from catalogsift.functions.locales import FoldingTable
from catalogsift.functions.tokenizer import Tokenizer
from catalogsift.operators import matching
from catalogsift.operators.matching import KeywordList, keyword_table, match_name

# The (MAX_EXPRESSION_KEYWORDS, MAX_AUTOMATON_KEYWORDS) thresholds that select each strategy.
MATCHING_STRATEGIES = {
    "expressions": (1_000, 1_000),
    "automaton": (0, 1_000),
    "many automata": (0, 7),
}


def fold(text, rule):
    if rule == IGNORE_ACCENTS:
        decomposed = unicodedata.normalize("NFD", text.lower())
        return "".join(char for char in decomposed if not unicodedata.combining(char))
    return text.lower() if rule == IGNORE_CASE else text


def holds(value, keyword, rule):
    wildcards = {"%": ".*", "_": "."}
    regex = "".join(
        wildcards.get(char, re.escape(char)) for char in fold(keyword, rule)
    )
    return (
        value is not None and re.search(regex, fold(value, rule), re.DOTALL) is not None
    )


@pytest.fixture(params=MATCHING_STRATEGIES)
def matches(request, spark, monkeypatch):
    """Return a function that matches values under all collation rules, parametrized by strategy."""
    monkeypatch.setattr(
        matching, "MAX_EXPRESSION_KEYWORDS", MATCHING_STRATEGIES[request.param][0]
    )
    monkeypatch.setattr(
        matching, "MAX_AUTOMATON_KEYWORDS", MATCHING_STRATEGIES[request.param][1]
    )

    def collect_matches(values, keywords):
        rows = [(value, rule, rule) for value in values for rule in RULES]
        names_df = spark.createDataFrame(
            rows, "name string, under int, rule int"
        ).coalesce(2)
        search_keywords = keyword_table(
            spark.createDataFrame(zip(keywords), "keyword string").coalesce(1)
        )
        if request.param == "expressions":
            search_keywords = KeywordList(keywords)
        return sorted(map(tuple, match_name(names_df, search_keywords).collect()))

    return collect_matches


def test_random_patterns_match_reference_regex(matches):
    rng = random.Random(1)

    def generate_strings(count, max_length, alphabet):
        lengths = (rng.randint(1, max_length) for _ in range(count))
        return {"".join(rng.choices(alphabet, k=length)) for length in lengths}

    alphabet = "aaeeAEéÉ\u0301 \n\\.[]^$|*(Яя🔒%_"
    long_keyword = "a_rather_long" + "x" * 40
    values = [
        *generate_strings(150, 14, alphabet),
        None,
        "",
        " ",
        long_keyword,
        long_keyword[:-1],
    ]
    keywords = generate_strings(45, 4, alphabet + "%_") | {
        "%",
        "_",
        " ",
        "%%",
        "\u0301",
        long_keyword,
    }
    expected = [
        (value, rule, keyword)
        for value in values
        for rule in RULES
        for keyword in keywords
        if holds(value, keyword, rule)
    ]
    assert matches(values, keywords) == sorted(expected)


def test_many_wildcards_do_not_backtrack(matches):
    assert matches(["a" * 20_000], ["a%" * 30 + "b"]) == []


def test_all_null_input_has_no_matches(matches):
    assert matches([None], ["a", "%"]) == []


def test_maps_collation_names_to_rules(spark):
    expected_rules = {
        "Latin1_General_100_CI_AI": IGNORE_ACCENTS,
        "SQL_Latin1_General_CP1_CI_AS": IGNORE_CASE,
        "Latin1_General_CS_AI": EXACT,
        "Latin1_General_BIN2": EXACT,
        None: IGNORE_CASE,
    }
    columns = (collation_rule(F.lit(name).cast("string")) for name in expected_rules)
    assert list(spark.range(1).select(*columns).first()) == list(
        expected_rules.values()
    )


def test_executor_code_unpickles_without_package_installed(tmp_path):
    helpers = [Tokenizer("a-z"), FoldingTable({}, {}, {}), _build_segment_postings]
    pickled = cloudpickle.dumps([_build_matcher(["dead", "de%lock"]), *helpers])
    script = "import pickle, sys; sys.modules['catalogsift'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
