"""Test URL rules, the Bloom prefilter and the exact blocklist join. All URLs are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from catalogsift.llm import bloom
from catalogsift.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tests.llm.samples import bag, get_physical_plan

RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(BLOCK, "com", "/de/"),
]
LISTED_URLS = [
    "http://bad.example/a?x=1&y=2",
    "//bad.example/a?x=1",
    "http://a.org/",
    None,
] * 2
CASES = {
    "https://WWW.Example.ORG/en/12?q#f": (
        "www.example.org",
        "/en/12",
        "example.org/en/1",
        BLOCK,
    ),
    "https://example.org/EN/1": ("example.org", "/EN/1", "org/", ALLOW),
    "https://notexample.org/en/1": ("notexample.org", "/en/1", "org/", ALLOW),
    "http://example.org?/en/1": ("example.org", "", None, ALLOW),
    "http://com/de/x\ny": ("com", "/de/x\ny", "com/de/", BLOCK),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
    "x?://É.COM/de/://b.org/": ("É.com", "/de/://b.org/", "com/de/", BLOCK),
    "http://a.org/": ("a.org", "/", "org/", ALLOW),
    "https://u@WWW.bad.example:443//./a/?y=2&utm_id=7&x=1#top": (
        "u@www.bad.example:443",
        "//./a/",
        None,
        BLOCK,
    ),
    "http://bad.example/a?x=1": ("bad.example", "/a", None, ALLOW),
    "http://bad.example/A?x=1&y=2": ("bad.example", "/A", None, ALLOW),
    "example.org/en/1": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
    "http://a.net/" + "x" * 500_000: ("a.net", "/" + "x" * 500_000, None, ALLOW),
}


def create_urls_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string").coalesce(2)


def create_numbered_urls_df(spark, count):
    return spark.range(count).selectExpr(
        "id AS page_id", "concat('http://a.example/', id) AS url"
    )


def test_rules_take_precedence_over_blocklist(spark):
    rows = [(page_id, url) for url in CASES for page_id in (1, 1, None)]
    pages_df = create_urls_df(spark, rows).withColumns(
        dict.fromkeys(["host", "listed", "salt"], F.lit(0))
    )
    classified_df = classify_urls(
        pages_df, RULES, create_urls_df(spark, list(enumerate(LISTED_URLS)))
    )
    assert bag(classified_df.drop("listed")) == Counter(
        (page_id, *CASES[url]) for page_id, url in rows
    )


def test_results_are_exact_with_saturated_bloom_filter(spark, monkeypatch, capsys):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 16)
    pages_df = create_numbered_urls_df(spark, 5000)
    classified_df = classify_urls(pages_df, [], pages_df.filter("page_id % 5 = 0"))
    assert dict(bag(classified_df, "page_id", "listed").elements()) == {
        n: n % 5 == 0 for n in range(5000)
    }
    plan = get_physical_plan(classified_df, capsys)
    assert "ShuffledHashJoin" in plan and not re.search(
        "Python|Arrow|Cartesian|NestedLoop", plan
    )


@pytest.mark.parametrize(("n_pages", "n_listed"), [(0, 3), (3, 0)])
def test_handles_empty_input_or_blocklist(spark, n_pages, n_listed):
    classified_df = classify_urls(
        create_numbered_urls_df(spark, n_pages),
        RULES,
        create_numbered_urls_df(spark, n_listed),
    )
    assert [row.verdict for row in classified_df.collect()] == [ALLOW] * n_pages
