"""Searches that combine hits using rules other than per-entity all/any matching."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogsift.functions.collation import IGNORE_ACCENTS, IGNORE_CASE, is_ascii
from catalogsift.functions.names import flag_columns, flag_names
from catalogsift.functions.patterns import validate_keywords, sort_keywords
from catalogsift.functions.text import (
    substring_edit_distance,
    prevent_inlining,
    fuzzy_prefilter,
)
from catalogsift.operators.databases import DatabaseScope, exclude_system_databases
from catalogsift.operators.entities import (
    distinct_objects,
    exclude_system_objects,
    join_objects,
    parent_join_key,
)
from catalogsift.operators.hits import (
    ALL_SETS,
    BODY,
    NAME,
    collect_keywords_by_object,
    object_hits,
    searchable_values,
)
from catalogsift.operators.matching import keyword_list, match_keywords
from catalogsift.sources.schemas import OBJECT_KEY
from catalogsift.sources.snapshot import Catalog

_OUTPUT_COLUMNS = [*OBJECT_KEY, "object_name", "type"]


def boolean_search(
    catalog: Catalog,
    databases: DatabaseScope,
    required: Sequence[str] = (),
    optional: Sequence[str] = (),
    forbidden: Sequence[str] = (),
) -> DataFrame:
    """Find objects whose text matches all required keywords and no forbidden keywords.

    If optional keywords are given, at least one must also match, and each gets a flag column.
    """
    if not required and not optional:
        raise ValueError("at least one required or optional keyword is needed")
    keywords = keyword_list([*required, *optional, *forbidden])

    def count_matches(words: Sequence[str]) -> Column:
        return F.size(
            F.array_intersect("held", F.lit(list(words)).cast("array<string>"))
        )

    matches = collect_keywords_by_object(
        catalog.definitions, databases, keywords
    ).filter(
        (count_matches(required) == len(required))
        & (count_matches(optional) >= min(len(optional), 1))
        & (count_matches(forbidden) == 0)
    )
    flags = flag_columns(F.col("held"), sort_keywords(optional), _OUTPUT_COLUMNS)
    return exclude_system_objects(join_objects(matches, catalog)).select(
        *_OUTPUT_COLUMNS, *flags
    )


def family_search(
    catalog: Catalog, databases: DatabaseScope, keywords: Iterable[str]
) -> DataFrame:
    """Find objects that match every keyword across the object, its columns and its children.

    An object's hits roll up to its parent if one exists, and otherwise stay with the object.
    ``<keyword>_hits`` is the hit count after the rollup.
    """
    search_terms = keyword_list(keywords)
    parents = distinct_objects(catalog, "type").toDF("db", "heir", "heir_type")
    rollup_id = F.when(F.isnotnull("heir_type"), F.col("heir")).otherwise(
        F.col("object_id")
    )
    counts = F.array(
        *(F.count_if(F.col("keyword") == word) for word in search_terms.words)
    )
    rolled_up_hits = (
        object_hits(catalog, databases, search_terms, ALL_SETS)
        .join(distinct_objects(catalog, "parent_object_id"), OBJECT_KEY)
        .withColumn("heir", parent_join_key())
        .join(parents, ["db", "heir"], "left")
        .groupBy("db", rollup_id.alias("object_id"))
        .agg(counts.alias("counts"))
        .filter(F.array_min("counts") > 0)
    )
    count_columns = flag_names(
        [f"{word}_hits" for word in search_terms.words], _OUTPUT_COLUMNS
    )
    return exclude_system_objects(join_objects(rolled_up_hits, catalog)).select(
        *_OUTPUT_COLUMNS,
        *(
            F.col("counts")[index].alias(name)
            for index, name in enumerate(count_columns)
        ),
    )


def find_hits_hidden_by_collation(
    catalog: Catalog, databases: DatabaseScope, keywords: Iterable[str]
) -> DataFrame:
    """Find keywords that match an object's text, name or columns only when ignoring case or accents.

    Each value is matched under its database's collation rule and every looser rule that could
    change the result. The strictest matching rule determines the ``reason``.
    """
    search_terms = keyword_list(keywords)
    values = databases.with_rule(searchable_values(catalog, ALL_SETS))
    all_ascii = is_ascii(F.col("value")) & all(
        word.isascii() for word in search_terms.words
    )
    loosest_rule = F.when(all_ascii, IGNORE_CASE).otherwise(IGNORE_ACCENTS)
    candidates = (
        values.filter(F.col("rule") != IGNORE_ACCENTS)
        .withColumnRenamed("rule", "own_rule")
        .withColumn("tried_rule", F.explode(F.sequence("own_rule", loosest_rule)))
        .withColumn("rule", F.col("tried_rule"))
    )
    is_body = F.col("set") == BODY
    source = (
        F.when(is_body, "text").when(F.col("set") == NAME, "name").otherwise("columns")
    )
    reason = F.when(F.col("strictest") == IGNORE_CASE, "case").otherwise("accent")
    return (
        match_keywords(candidates, "value", search_terms, lowered=is_body)
        .groupBy(*OBJECT_KEY, "set", "keyword", "own_rule")
        .agg(F.min("tried_rule").alias("strictest"))
        .filter(F.col("strictest") > F.col("own_rule"))
        .select(*OBJECT_KEY, source.alias("source"), "keyword", reason.alias("reason"))
    )


def fuzzy_search_names(catalog: Catalog, keyword: str, max_edits: int = 2) -> DataFrame:
    """Find object and column names with a substring within ``max_edits`` of a literal keyword."""
    validate_keywords([keyword])
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    names = catalog.objects.select(
        *OBJECT_KEY, F.lit("object").alias("kind"), "name"
    ).unionByName(
        catalog.columns.select(*OBJECT_KEY, F.lit("column").alias("kind"), "name")
    )
    name_lower = F.col("lowered")
    keyword_lower = keyword.lower()
    edit_distance = prevent_inlining(
        substring_edit_distance(name_lower, keyword_lower, max_edits)
    ).alias("edits")
    return (
        exclude_system_databases(names)
        .withColumn("lowered", prevent_inlining(F.lower("name")))
        .filter(fuzzy_prefilter(name_lower, keyword_lower, max_edits))
        .select(*names.columns, edit_distance)
        .filter(F.isnotnull("edits"))
        .distinct()
    )
