"""Match every value against every keyword in the scan stage, without a shuffle.

Small keyword lists compile to JVM expressions, one substring test per keyword. Larger lists use an
Aho-Corasick automaton over Arrow batches, whose cost per character is independent of the keyword
count. A keyword table is split across as many bounded-size automata as needed.
"""

from collections.abc import Iterable
from functools import cached_property, reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsift.functions.automaton import keywords_in
from catalogsift.functions.collation import (
    EXACT,
    IGNORE_ACCENTS,
    IGNORE_CASE,
    keyword_forms,
    strip_accents,
)
from catalogsift.functions.patterns import (
    validate_keywords,
    contains_keyword,
    sort_keywords,
)

MAX_EXPRESSION_KEYWORDS = 8
MAX_AUTOMATON_KEYWORDS = 200_000


def fold_values(rows: DataFrame, column: str, lowered: Column | bool) -> DataFrame:
    """Replace ``column`` with ``folded``, its value normalized for the row's comparison ``rule``.

    Set ``lowered`` to lowercase under every rule, as for source text. Names are lowercased only
    under case-insensitive rules.
    """
    ignores_case = F.lit(lowered) | (F.col("rule") != EXACT)
    case_folded = rows.withColumn(
        "folded", F.when(ignores_case, F.lower(column)).otherwise(rows[column])
    )
    value = F.col("folded")
    normalized = F.when(
        F.col("rule") == IGNORE_ACCENTS, strip_accents(value)
    ).otherwise(value)
    return case_folded.drop(column).withColumn("folded", normalized)


class KeywordList:
    """A keyword list small enough to embed in the query plan."""

    fold = staticmethod(fold_values)

    def __init__(self, keywords: Iterable[str]) -> None:
        """Store the keywords, which must be distinct, in `words` in report order."""
        self.words = sort_keywords(keywords)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``keyword``."""
        return spark.createDataFrame(
            pa.table({"keyword": pa.array(self.words, pa.string())})
        )

    def match(self, normalized_df: DataFrame) -> DataFrame:
        """Return one row per normalized value and matching ``keyword``."""
        return _explode_matches(normalized_df, self._found)

    def held(self) -> Column:
        """Return an array of the keywords found in ``folded``; empty for a null value."""
        return F.array_compact(self._found)

    @cached_property
    def _found(self) -> Column:
        if 0 < len(self.words) <= MAX_EXPRESSION_KEYWORDS:
            return F.array(
                *(F.when(_contains_keyword(keyword), keyword) for keyword in self.words)
            )
        return keywords_in("folded", "rule", self.words)


class KeywordDictionary:
    """A keyword table of any size, split into automata of up to `MAX_AUTOMATON_KEYWORDS` keywords.

    The automata are built and broadcast sequentially. Each scans the values in a separate pass, so
    a task holds only one in memory. A streaming query cannot change how many times it reads its
    source under the same checkpoint, so streaming tasks apply all automata in a single pass.
    """

    fold = staticmethod(fold_values)
    forms = staticmethod(keyword_forms)

    def __init__(self, keywords: DataFrame) -> None:
        """Initialize from a DataFrame of distinct, non-null ``keyword`` values."""
        self._table = keywords.select("keyword")

    @cached_property
    def words(self) -> list[str]:
        """The keywords in report order, collected only for results with one column per keyword."""
        return sort_keywords(self._table.toArrow()["keyword"].to_pylist())

    def table(self, _spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``keyword``."""
        return self._table

    def match(self, normalized_df: DataFrame) -> DataFrame:
        """Return one row per normalized value and matching ``keyword``."""
        match_exprs = (
            [F.concat(*self._automata)] if normalized_df.isStreaming else self._automata
        )
        return reduce(
            DataFrame.union,
            (_explode_matches(normalized_df, expr) for expr in match_exprs),
        )

    @cached_property
    def _automata(self) -> list[Column]:
        keyword_iter = (keyword for (keyword,) in self._table.toLocalIterator())
        automata = []
        while (
            batch := list(islice(keyword_iter, MAX_AUTOMATON_KEYWORDS))
        ) or not automata:
            automata.append(keywords_in("folded", "rule", batch, self.forms))
        return automata


Keywords = KeywordList | KeywordDictionary


def keyword_list(keywords: Iterable[str] | None) -> KeywordList:
    """Build a `KeywordList`, validating the keywords for presence, length and uniqueness."""
    return KeywordList(validate_keywords(keywords))


def keyword_table(keywords: DataFrame) -> KeywordDictionary:
    """Build a `KeywordDictionary` from a table with any number of distinct, non-null keywords."""
    return KeywordDictionary(keywords)


def match_keywords(
    rows: DataFrame, column: str, keywords: Keywords, lowered: Column | bool
) -> DataFrame:
    """Return one row per input row and ``keyword`` in ``column``; drop ``column`` and ``rule``."""
    return keywords.match(keywords.fold(rows, column, lowered))


def match_text(rows: DataFrame, keywords: Keywords) -> DataFrame:
    """Apply `match_keywords` to ``text``, first lowercasing the text but not the keywords."""
    return match_keywords(rows, "text", keywords, lowered=True)


def match_name(rows: DataFrame, keywords: Keywords) -> DataFrame:
    """Apply `match_keywords` to ``name``, preserving its case and keeping it in the result."""
    return match_keywords(
        rows.withColumn("value", F.col("name")), "value", keywords, lowered=False
    )


def with_matched_keywords(rows: DataFrame, keywords: KeywordList) -> DataFrame:
    """Replace ``text`` with ``held``, the array of matched keywords, keeping every input row."""
    normalized_df = fold_values(rows, "text", lowered=True)
    return normalized_df.withColumn("held", keywords.held()).drop("folded", "rule")


def _explode_matches(normalized_df: DataFrame, matches: Column) -> DataFrame:
    # Explode before filtering so the optimizer doesn't repeat the normalization for each keyword.
    hits = normalized_df.withColumn("keyword", F.explode(matches))
    return hits.filter(F.isnotnull("keyword")).drop("folded", "rule")


def _contains_keyword(keyword: str) -> Column:
    forms = keyword_forms(keyword)
    predicates = {form: contains_keyword(F.col("folded"), form) for form in set(forms)}
    if len(predicates) == 1:
        return predicates[keyword]
    return (
        F.when(F.col("rule") == EXACT, predicates[forms[EXACT]])
        .when(F.col("rule") == IGNORE_CASE, predicates[forms[IGNORE_CASE]])
        .otherwise(predicates[forms[IGNORE_ACCENTS]])
    )
