"""Classify URLs using a small set of host and path rules, then a block list of any size.

A blocked Bloom filter of the listed URLs rules out most pages map-side. Only candidate matches are
shuffled into an exact hash join, which removes the false positives.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogsift.llm.bloom import bloom_join
from catalogsift.llm.columns import ascii_lower, with_struct_fields
from catalogsift.sources.workspace import stash

ALLOW, BLOCK = "allow", "block"
TRACKING_PARAMETER = "(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, under a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @classmethod
    def parse(cls, verdict: str, name: str) -> Self:
        """Parse a rule from its `name`. A bare host matches all paths."""
        host, slash, path = name.partition("/")
        return cls(verdict, host.lower(), slash + path)

    @property
    def name(self) -> str:
        """The rule's display name in results, such as ``example.org/news/``."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], block_list: DataFrame
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` per ``url``.

    The longest matching rule applies, with ties going to the first. If no rule matches, a page is
    blocked when it is ``listed``, meaning its `canonical_url` matches that of a block list ``url``.

    A URL that is null or lacks ``://`` has an empty host and path, is allowed, and is ignored in
    the block list. Each page row produces one output row, regardless of its ID or of duplicates in
    either table. Other columns are ignored, and either table may be empty.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    canonical = canonical_url(url).alias("canonical")
    entries = block_list.select(canonical).filter(F.col("canonical") != "").distinct()
    listed = stash(entries.withColumn("listed", F.lit(True)), "block-list").hint(
        "shuffle_hash"
    )

    parts = F.struct(
        _extract_host(url).alias("host"), _path(url).alias("path"), canonical
    )
    parsed = with_struct_fields(pages.select("page_id", "url"), parts).drop("url")
    joined = bloom_join(parsed, listed, "canonical", "page_id", "left")
    rule = _match_rule(F.col("host"), F.col("path"), rules)
    block_list_verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    return joined.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], block_list_verdict).alias("verdict"),
        F.isnotnull("listed").alias("listed"),
    )


def compile_block_list(pages: DataFrame, host_keywords: Sequence[str]) -> DataFrame:
    """Return each ``url`` whose host, split on dots and hyphens, has a given lowercase keyword.

    Null and malformed URLs are never listed. Other columns are ignored.
    """
    host_tokens = F.split(_extract_host(F.col("url").cast("string")), "[^a-z0-9_]+")
    blocked_keywords = F.lit(list(host_keywords)).cast("array<string>")
    return pages.filter(F.arrays_overlap(host_tokens, blocked_keywords)).select("url")


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form.

    Lowercases the host and sorts the query parameters. Removes the scheme, user info, ``www.``,
    default port, empty or ``.`` path segments, tracking parameters and fragment.
    """
    host = F.regexp_replace(_extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    segments = F.filter(
        F.split(_path(url), "/"), lambda segment: ~segment.isin("", ".")
    )
    parameters = F.filter(
        F.split(F.regexp_extract(url, _HOST_PATH_QUERY, 3), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat_ws("?", F.concat_ws("/", host, segments), query)


def _extract_host(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(url, _HOST_PATH_QUERY, 1))


def _path(url: Column) -> Column:
    return F.regexp_extract(url, _HOST_PATH_QUERY, 2)


def _match_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    match_exprs = []
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"the rule for {rule.name} must {ALLOW} or {BLOCK}")
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        result = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        match_exprs.append(F.when(host_matches & path.startswith(rule.path), result))
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )
