"""Find keyword matches that span fragment boundaries."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogsift.functions.collation import RULES, fold_keyword
from catalogsift.functions.text import truncate_middle
from catalogsift.operators.databases import DatabaseScope
from catalogsift.operators.matching import KeywordList, fold_values, keyword_list
from catalogsift.operators.texts import (
    block_number,
    unused_filler_char,
    has_long_texts,
    concat_text,
)
from catalogsift.sources.schemas import FRAGMENT_KEY, OBJECT_KEY


def whole_text_hits(
    definitions: DataFrame, databases: DatabaseScope, keywords: Iterable[str]
) -> DataFrame:
    """Return one row per object and keyword found in its full text.

    ``cut_only`` is true if no single fragment contains the keyword.

    Each fragment is searched at scan time, then trimmed to a prefix and suffix as long as the
    longest keyword. These are concatenated and searched again: first per block if any text is very
    long, then per object. A keyword with an inner ``%`` can span any distance, so fragments that
    contain one of its parts are not trimmed.
    """
    matcher = keyword_list(keywords)
    fragments = databases.with_rule(definitions.filter(F.isnotnull("text")))
    chunks = fold_values(fragments, "text", lowered=True).withColumn(
        "uncut", matcher.held()
    )
    chunks = chunks.withColumn("held", F.col("uncut"))
    if has_long_texts(definitions):
        chunks = _match_across_boundaries(chunks, matcher, block_number())
    hits = _match_across_boundaries(chunks, matcher).withColumn(
        "keyword", F.explode_outer("held")
    )
    is_boundary_only = ~F.array_contains("uncut", F.col("keyword"))
    return hits.filter(F.isnotnull("keyword")).select(
        *OBJECT_KEY, "keyword", is_boundary_only.alias("cut_only")
    )


def _match_across_boundaries(
    chunks: DataFrame, matcher: KeywordList, *group_cols: Column
) -> DataFrame:
    """Concatenate the edges of adjacent chunks and add boundary-spanning keywords to ``held``."""

    def union_arrays(column: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(column))).alias(column)

    return (
        chunks.select(
            *FRAGMENT_KEY,
            "rule",
            "uncut",
            "held",
            _fragment_edges(matcher).alias("text")
        )
        .groupBy(*OBJECT_KEY, "rule", *group_cols)
        .agg(
            F.min("seq").alias("seq"),
            concat_text().alias("folded"),
            union_arrays("uncut"),
            union_arrays("held"),
        )
        .withColumn("held", F.array_union("held", matcher.held()))
    )


def _fragment_edges(matcher: KeywordList) -> Column:
    folded = [
        fold_keyword(keyword, rule) for keyword in matcher.words for rule in RULES
    ]
    unbounded_keywords = [
        keyword for keyword in matcher.words if "%" in keyword.strip("%")
    ]
    parts = {
        part for keyword in unbounded_keywords for part in keyword.split("%") if part
    }
    keep_full_text = F.size(KeywordList(parts).held()) > 0 if parts else F.lit(False)
    # The filler is as long as the longest keyword, so "_" wildcards cannot match across it.
    margin = max(map(len, folded))
    return truncate_middle(
        F.col("folded"), keep_full_text, margin, unused_filler_char(folded) * margin
    )
