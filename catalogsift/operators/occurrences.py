"""Keyword positions and occurrence counts in full source texts.

These analyses depend on character positions, so they match keywords literally and in lowercase,
regardless of database collation. Text far from any keyword is pruned from the fragments before
the shuffle.
"""

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogsift.functions.patterns import validate_keywords
from catalogsift.functions.text import (
    LETTERS_AND_DIGITS,
    prevent_inlining,
    contains_any,
    lowered_contains_any,
    occurrences,
    mask_unmatched_lines,
    truncate_middle,
    with_word_boundaries,
)
from catalogsift.operators.regions import (
    MULTILINE_MARKERS,
    self_contained_passages,
    split_regions,
)
from catalogsift.operators.texts import (
    PASSAGE_KEY,
    Passages,
    safe_break_chars,
    unused_filler_char,
)
from catalogsift.sources.schemas import OBJECT_KEY

# Pairs are counted in buckets of this many characters to bound the size of each window partition.
STRETCH_CHARS = 1_000_000


def occurrence_counts(definitions: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Count non-overlapping ``occurrences``, left to right, per object and matched keyword."""
    literals = _literals(keywords)
    return _counts_by_object(
        _lowered_passages(definitions, literals),
        literals,
        occurrences=lambda literal: occurrences(F.col("text"), literal),
    )


def top_users(
    definitions: DataFrame, keywords: Iterable[str], places: int
) -> DataFrame:
    """Return the top objects by occurrences per database and keyword, breaking ties by lowest id.

    Spark applies the limit in every task before the window's shuffle, so a large database sends
    no more than ``places`` rows per task.
    """
    rank_window = Window.partitionBy("db", "keyword").orderBy(
        F.desc("occurrences"), "object_id"
    )
    return (
        occurrence_counts(definitions, keywords)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select("db", "keyword", "place", "object_id", "occurrences")
    )


def whole_word_hits(definitions: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Find objects with a whole-word match, meaning one with no adjacent letter or digit.

    ``embedded`` counts the keyword's remaining occurrences.
    """
    literals = _literals(keywords)

    def count_whole_words(literal: str) -> Column:
        return F.regexp_count(
            "text", F.lit(with_word_boundaries(re.escape(literal), LETTERS_AND_DIGITS))
        )

    counts = _counts_by_object(
        _lowered_passages(definitions, literals),
        literals,
        whole=count_whole_words,
        total=lambda literal: occurrences(F.col("text"), literal),
    )
    embedded = (F.col("total") - F.col("whole")).alias("embedded")
    return counts.filter(F.col("whole") > 0).select(
        *OBJECT_KEY, "keyword", "whole", embedded
    )


def hits_by_region(definitions: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Count occurrences in code, comments and string literals per object and keyword.

    An occurrence that is only partly inside a comment or string counts as code.
    """
    literals = _literals(keywords)
    search_terms = list(literals.values())
    pruned_text = mask_unmatched_lines(
        F.col("text"), [*search_terms, *MULTILINE_MARKERS]
    )
    passages = (
        self_contained_passages(definitions, pruned_text)
        .withColumn("text", prevent_inlining(F.lower("text")))
        .filter(contains_any(F.col("text"), search_terms))
    )
    counts = _counts_by_object(
        split_regions(passages, unused_filler_char(search_terms)),
        literals,
        total=lambda literal: occurrences(F.col("text"), literal),
        in_comments=lambda literal: occurrences(F.col("comments"), literal),
        in_strings=lambda literal: occurrences(F.col("strings"), literal),
    )
    in_code = (F.col("total") - F.col("in_comments") - F.col("in_strings")).alias(
        "in_code"
    )
    return counts.select(*OBJECT_KEY, "keyword", in_code, "in_comments", "in_strings")


def matching_lines(definitions: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Return one row per source line and matched keyword, with the line number and text."""
    literals = _literals(keywords)
    text = F.col("text")
    lines = (
        Passages(
            definitions,
            breaks="\n",
            thinned=mask_unmatched_lines(text, list(literals.values())),
        )
        .with_offset(lambda passage: occurrences(passage, "\n"))
        .select(
            *OBJECT_KEY,
            "offset",
            F.posexplode(F.split(text, "\n")).alias("position", "line"),
        )
        .filter(F.col("line") != "")
        .withColumn("line_text", _strip_carriage_return(F.col("line")))
        .withColumn("text", F.lower("line_text"))
    )
    hits = _compute_keyword_metrics(
        lines,
        literals,
        first_at=lambda literal: F.instr(text, literal),
        occurrences=lambda literal: occurrences(text, literal),
    )
    line_no = (F.col("offset") + F.col("position") + 1).cast("int").alias("line_no")
    return hits.select(
        *OBJECT_KEY, line_no, "keyword", "first_at", "occurrences", "line_text"
    )


def proximity_search(
    definitions: DataFrame, first: str, second: str, max_gap: int
) -> DataFrame:
    """Find objects where two keywords occur at most ``max_gap`` characters apart, in either order.

    Pairs are counted without being materialized: for each occurrence, a sliding window counts the
    other keyword's occurrences that end at most ``max_gap`` characters before it. Overlapping
    occurrences do not count as a pair.
    """
    search_terms = list(_literals([first, second]).values())
    if max_gap < 0:
        raise ValueError("max_gap must not be negative")
    has_hit = lowered_contains_any(F.col("text"), search_terms)
    margin = max(map(len, search_terms)) + max_gap
    pruned_text = truncate_middle(
        F.col("text"), has_hit, margin, unused_filler_char(search_terms)
    )
    positions = _positions(
        Passages(definitions, safe_break_chars(search_terms), pruned_text), search_terms
    )

    # Each occurrence emits start and end events; starts look back for the other keyword's ends.
    start = F.col("start")
    end = F.col("end")
    side = F.col("side")
    buckets_in_range = F.sequence(
        *(F.floor(position / STRETCH_CHARS) for position in (end, end + max_gap))
    )

    def build_event(
        bucket: Column, leading_side: Column, position: Column, is_end: bool
    ) -> Column:
        fields = {
            "stretch": bucket,
            "leader": leading_side,
            "at": position,
            "is_end": F.lit(is_end),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    events = F.array_append(
        F.transform(
            buckets_in_range, lambda bucket: build_event(bucket, side, end, True)
        ),
        build_event(F.floor(start / STRETCH_CHARS), 1 - side, start, False),
    )
    gap_window = Window.partitionBy(*OBJECT_KEY, "stretch", "leader").orderBy("at")
    gap_window = gap_window.rangeBetween(-max_gap, Window.currentRow)
    end_position = F.when(F.col("is_end"), F.col("at"))
    return (
        positions.select(*OBJECT_KEY, F.inline(events))
        .withColumn("pairs", F.count(end_position).over(gap_window))
        .withColumn("gap", F.col("at") - F.max(end_position).over(gap_window))
        .filter(~F.col("is_end") & (F.col("pairs") > 0))
        .groupBy(*OBJECT_KEY)
        .agg(
            F.sum("pairs").alias("near_pairs"),
            F.min("gap").cast("int").alias("min_gap"),
        )
    )


def _literals(keywords: Iterable[str]) -> dict[str, str]:
    """Map each original keyword to the lowercase literal to search for."""
    return {keyword: keyword.lower() for keyword in validate_keywords(keywords)}


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _lowered_passages(definitions: DataFrame, literals: dict[str, str]) -> DataFrame:
    """Return lowercased passages that preserve every occurrence and its adjacent characters."""
    search_terms = list(literals.values())
    pruned_text = mask_unmatched_lines(F.col("text"), search_terms)
    passages = Passages(definitions, safe_break_chars(search_terms), pruned_text)
    return passages.rows.withColumn("text", F.lower("text"))


def _compute_keyword_metrics(
    df: DataFrame, literals: dict[str, str], **metrics: Callable[[str], Column]
) -> DataFrame:
    """Return one row per input row and ``keyword`` found in ``text``, with a column per metric."""
    metric_structs = (
        F.when(
            F.col("text").contains(literal),
            F.struct(
                F.lit(keyword).alias("keyword"),
                *(metric(literal).alias(name) for name, metric in metrics.items()),
            ),
        )
        for keyword, literal in literals.items()
    )
    return df.select("*", F.inline(F.array(*metric_structs))).filter(
        F.isnotnull("keyword")
    )


def _counts_by_object(
    passages: DataFrame, literals: dict[str, str], **counts: Callable[[str], Column]
) -> DataFrame:
    grouped = _compute_keyword_metrics(passages, literals, **counts).groupBy(
        *OBJECT_KEY, "keyword"
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in counts))


def _positions(passages: Passages, literals: list[str]) -> DataFrame:
    """Return each occurrence's ``start`` and ``end``; ``side`` indexes the two literals."""
    # Split before each occurrence so the cumulative segment length gives its position. Padding
    # ensures that an occurrence at the start of the text also has a preceding segment.
    padded_text = F.concat(F.lit(unused_filler_char(literals)), F.lower("text"))
    text = F.col("text")
    may_have_pair = ~F.col("is_whole") | (
        text.contains(literals[0]) & text.contains(literals[1])
    )
    side_structs = (
        F.struct(
            F.lit(side).alias("side"),
            F.lit(len(literal)).alias("width"),
            F.when(may_have_pair, F.split(text, f"(?={re.escape(literal)})")).alias(
                "pieces"
            ),
        )
        for side, literal in enumerate(literals)
    )
    leading_segments = F.slice("pieces", 1, F.size("pieces") - 1)
    cumulative_length = F.sum("size").over(
        Window.partitionBy(*PASSAGE_KEY, "side").orderBy("number")
    )
    return (
        passages.with_offset(lambda text: F.length(F.lower(text)))
        .withColumn("text", padded_text)
        .select(*PASSAGE_KEY, "offset", F.inline(F.array(*side_structs)))
        .select("*", F.posexplode(leading_segments).alias("number", "piece"))
        .withColumn("size", F.length("piece"))
        .withColumn("start", F.col("offset") + cumulative_length - 1)
        .select(
            *OBJECT_KEY, "side", "start", (F.col("start") + F.col("width")).alias("end")
        )
    )
