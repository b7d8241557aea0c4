"""Reports on a keyword watchlist, which may be far too large for one flag column per keyword."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsift.functions.names import display_name, qualify_name
from catalogsift.operators.databases import DatabaseScope
from catalogsift.operators.entities import (
    distinct_objects,
    exclude_system_objects,
    join_objects,
    join_parents,
)
from catalogsift.operators.hits import (
    ALL_SETS,
    BODY,
    BROKER,
    COLUMN,
    NAME,
    broker_hits,
    collect_keywords_by_object,
    object_hits,
)
from catalogsift.operators.matching import Keywords, keyword_table, match_text
from catalogsift.operators.report import expand_keyword_flags
from catalogsift.sources.schemas import OBJECT_KEY
from catalogsift.sources.snapshot import Catalog
from catalogsift.sources.workspace import stash

_TOTALS = {"in_text": BODY, "in_names": NAME, "in_columns": COLUMN, "in_broker": BROKER}


def definition_hits(
    catalog: Catalog, databases: DatabaseScope, keywords: Keywords
) -> DataFrame:
    """Return one row per object and keyword in its text, with a count of matching ``fragments``."""
    fragment_counts = (
        match_text(databases.with_rule(catalog.definitions), keywords)
        .groupBy(*OBJECT_KEY, "keyword")
        .agg(F.count_distinct("seq").alias("fragments"))
    )
    hits = exclude_system_objects(join_objects(fragment_counts, catalog))
    return hits.select(*OBJECT_KEY, "keyword", "object_name", "type", "fragments")


def object_name_hits(
    catalog: Catalog, databases: DatabaseScope, keywords: Keywords
) -> DataFrame:
    """Return one row per object and keyword in its unqualified name, with the object's parent."""
    matches = object_hits(catalog, databases, keywords, [NAME])
    hits = exclude_system_objects(join_objects(matches, catalog, "parent_object_id"))
    display_name_col = display_name(F.col("type"), F.col("name"), F.col("object_name"))
    return join_parents(hits, catalog).select(
        *OBJECT_KEY,
        "keyword",
        display_name_col.alias("object_name"),
        "type",
        "parent_object_name",
        "parent_type",
    )


def column_hits(
    catalog: Catalog, databases: DatabaseScope, keywords: Keywords
) -> DataFrame:
    """Return one row per column and keyword in its name, with the column's parent object."""
    matches = object_hits(catalog, databases, keywords, [COLUMN])
    return exclude_system_objects(join_objects(matches, catalog)).select(
        *OBJECT_KEY,
        "column_name",
        "keyword",
        F.col("object_name").alias("parent_object_name"),
        F.col("type").alias("parent_type"),
        qualify_name("object_name", "column_name").alias("column_path"),
    )


def keyword_totals(
    catalog: Catalog, databases: DatabaseScope, watchlist: DataFrame
) -> DataFrame:
    """Count each watchlist keyword's hits by location, and the databases with at least one hit."""
    keywords = keyword_table(watchlist)
    matches = object_hits(catalog, databases, keywords, ALL_SETS)
    hits = (
        exclude_system_objects(join_objects(matches, catalog))
        .select("keyword", "db", "set")
        .unionByName(
            broker_hits(catalog, databases, keywords).select("keyword", "db", "set")
        )
    )
    counts = (
        F.count_if(F.col("set") == set_id).alias(name)
        for name, set_id in _TOTALS.items()
    )
    return (
        hits.unionByName(watchlist.select("keyword"), allowMissingColumns=True)
        .groupBy("keyword")
        .agg(*counts, F.count_distinct("db").alias("db_count"))
    )


def hit_rollup(
    catalog: Catalog, databases: DatabaseScope, keywords: Keywords
) -> DataFrame:
    """Count text hits and distinct objects by keyword, database and type, with rollup subtotals.

    Within a keyword, each object is one hit. The grand total counts an object only at its first
    keyword, which avoids a distinct count.
    """
    hits = (
        collect_keywords_by_object(catalog.definitions, databases, keywords)
        .join(distinct_objects(catalog, "type"), OBJECT_KEY)
        .select("db", "type", F.posexplode("held").alias("position", "keyword"))
    )
    depth = 3 - F.bit_count(F.grouping_id())
    object_count = F.when(F.col("depth") == 0, F.col("firsts")).otherwise(F.col("hits"))
    return (
        hits.rollup("keyword", "db", "type")
        .agg(
            depth.alias("depth"),
            F.count("*").alias("hits"),
            F.count_if(F.col("position") == 0).alias("firsts"),
        )
        .select("depth", "keyword", "db", "type", "hits", object_count.alias("objects"))
    )


def wide_flags(
    definitions: DataFrame, databases: DatabaseScope, keywords: Keywords
) -> DataFrame:
    """Return one row per object with a text hit, with a flag column named after each keyword."""
    return expand_keyword_flags(
        collect_keywords_by_object(definitions, databases, keywords),
        keywords.words,
        OBJECT_KEY,
    )


def list_set_flags(wide_df: DataFrame) -> DataFrame:
    """Return the names and count of the flags that are set in each row of `wide_flags`."""
    non_null_cols = F.json_object_keys(
        F.to_json(F.struct("*"), {"ignoreNullFields": "true"})
    )
    set_flags = F.slice(non_null_cols, len(OBJECT_KEY) + 1, len(wide_df.columns))
    return wide_df.select(*OBJECT_KEY, set_flags.alias("flagged")).withColumn(
        "score", F.size("flagged")
    )


def keyword_overlap(
    definitions: DataFrame, databases: DatabaseScope, keywords: Keywords
) -> DataFrame:
    """For co-occurring keywords, count objects with both and either, and their Jaccard index."""
    union_size = F.col("holders_a") + F.col("holders_b") - F.col("with_both")
    return _count_cooccurrences(definitions, databases, keywords).select(
        "keyword_a",
        "keyword_b",
        "with_both",
        union_size.alias("with_either"),
        (F.col("with_both") / union_size).alias("overlap"),
    )


def find_redundant_keywords(
    definitions: DataFrame, databases: DatabaseScope, keywords: Keywords
) -> DataFrame:
    """Return each redundant keyword with all the keywords it is ``covered_by``.

    One keyword covers another if it occurs in all ``objects`` that contain the other.
    """
    directed_pairs = (
        F.struct(
            F.col(f"keyword_{side}").alias("keyword"),
            F.col(f"holders_{side}").alias("objects"),
            F.col(f"keyword_{other_side}").alias("other"),
        )
        for side, other_side in ("ab", "ba")
    )
    return (
        _count_cooccurrences(definitions, databases, keywords)
        .select("with_both", F.inline(F.array(*directed_pairs)))
        .filter(F.col("with_both") == F.col("objects"))
        .groupBy("keyword", "objects")
        .agg(F.sort_array(F.collect_list("other")).alias("covered_by"))
    )


def _count_cooccurrences(
    definitions: DataFrame, databases: DatabaseScope, keywords: Keywords
) -> DataFrame:
    """For each co-occurring pair, count the objects ``with_both`` keywords and with each one.

    Objects with the same keyword set are first aggregated into one weighted row. Pairing a keyword
    with itself gives its object count.
    """
    remaining_keywords = F.slice("held", F.col("place") + 1, F.size("held"))
    counts = (
        collect_keywords_by_object(definitions, databases, keywords)
        .groupBy("held")
        .count()
        .select("*", F.posexplode("held").alias("place", "keyword_a"))
        .withColumn("keyword_b", F.explode(remaining_keywords))
        .groupBy("keyword_a", "keyword_b")
        .agg(F.sum("count").alias("with_both"))
    )
    counts = stash(counts, "keyword-pairs")
    is_self_pair = F.col("keyword_a") == F.col("keyword_b")
    pairs = counts.filter(~is_self_pair)
    totals = counts.filter(is_self_pair).drop("keyword_b")
    for side in "ab":
        pairs = pairs.join(
            totals.toDF(f"keyword_{side}", f"holders_{side}"), f"keyword_{side}"
        )
    return pairs
