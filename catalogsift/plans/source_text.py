"""Jobs that search, index, compare and rewrite reassembled source text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogsift.operators import occurrences, words
from catalogsift.operators.drift import find_differing_lines, find_drifted_objects
from catalogsift.operators.seams import whole_text_hits
from catalogsift.operators.texts import whole_texts
from catalogsift.plans.common import DEAD_LOCK, open_catalog, user_definitions
from catalogsift.sources.snapshot import Catalog, read_table
from catalogsift.sources.tables import save_table
from catalogsift.sources.workspace import checkpoint, new_temp_path


def definitions_reassemble(
    spark: SparkSession, snapshot: str, *, output: str | None = None
) -> DataFrame:
    """Write each object's reassembled text and return its size, checksum and completeness flag."""
    texts = whole_texts(read_table(spark, snapshot, "catalog_definitions"))
    saved_df = save_table(texts, output or new_temp_path(spark, "whole-texts"))
    return _replace_text_with_stats(saved_df, "chars", "text_sha256")


def search_across_fragments(
    spark: SparkSession,
    snapshot: str,
    *,
    keywords: Sequence[str] = (*DEAD_LOCK, "deadlock", "key_word"),
) -> DataFrame:
    """Search reassembled text and flag hits that a per-fragment search would miss."""
    catalog, databases = open_catalog(spark, snapshot)
    return whole_text_hits(catalog.definitions, databases, keywords)


def hit_lines(
    spark: SparkSession, snapshot: str, *, keywords: Sequence[str] = DEAD_LOCK
) -> DataFrame:
    """Return source lines containing a keyword, for reviewing hits without opening the object."""
    return occurrences.matching_lines(user_definitions(spark, snapshot), keywords)


def top_objects_by_occurrences(
    spark: SparkSession,
    snapshot: str,
    *,
    keywords: Sequence[str] = (*DEAD_LOCK, "cursor", "nolock"),
    top_n: int = 10,
) -> DataFrame:
    """Return the top N objects by occurrences per database and keyword, to prioritize cleanup."""
    return occurrences.top_users(user_definitions(spark, snapshot), keywords, top_n)


def search_whole_words(
    spark: SparkSession, snapshot: str, *, keywords: Sequence[str] = (*DEAD_LOCK, "log")
) -> DataFrame:
    """Find whole-word matches, so ``lock`` does not match ``block`` or ``nolock``."""
    return occurrences.whole_word_hits(user_definitions(spark, snapshot), keywords)


def search_code_comments_strings(
    spark: SparkSession, snapshot: str, *, keywords: Sequence[str] = DEAD_LOCK
) -> DataFrame:
    """Count hits separately for executable code, comments and string literals."""
    return occurrences.hits_by_region(user_definitions(spark, snapshot), keywords)


def search_nearby_keywords(
    spark: SparkSession,
    snapshot: str,
    *,
    first: str = "dead",
    second: str = "lock",
    max_gap: int = 80,
) -> DataFrame:
    """Find definitions in which two keywords are at most ``max_gap`` characters apart."""
    return occurrences.proximity_search(
        user_definitions(spark, snapshot), first, second, max_gap
    )


def search_relevance_scores(
    spark: SparkSession,
    snapshot: str,
    *,
    terms: Sequence[str] = ("deadlock", "invoice", "lock"),
) -> DataFrame:
    """Compute BM25 relevance scores, which favor rare terms and short definitions."""
    return words.bm25_scores(user_definitions(spark, snapshot), terms)


def word_index_build(
    spark: SparkSession, snapshot: str, *, output: str | None = None
) -> DataFrame:
    """Build an inverted index from words to objects and return its vocabulary."""
    index = words.WordIndex(spark, output or new_temp_path(spark, "word-index"))
    index.build(user_definitions(spark, snapshot))
    return index.vocabulary()


def same_name_drift(
    spark: SparkSession, snapshot: str, *, keywords: Sequence[str] = DEAD_LOCK
) -> DataFrame:
    """Find same-named objects that differ across databases, e.g. after a partially deployed fix."""
    return find_drifted_objects(Catalog.from_folder(spark, snapshot), keywords)


def same_name_drift_lines(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return lines that differ across an object's copies, to tell missed fixes from local edits."""
    return find_differing_lines(Catalog.from_folder(spark, snapshot))


def rename_scripts(
    spark: SparkSession,
    snapshot: str,
    *,
    old: str = "write_log",
    new: str = "write_audit_log",
    output: str | None = None,
) -> DataFrame:
    """Rename an identifier and write the affected scripts without modifying the snapshot."""
    scripts = checkpoint(
        words.rename_identifier(user_definitions(spark, snapshot), old, new)
    )
    path = output or new_temp_path(spark, "renamed-scripts")
    saved_df = save_table(scripts, path, ["db"], sort_by=["object_id"])
    return _replace_text_with_stats(saved_df, "new_chars", "new_sha256")


def _replace_text_with_stats(
    df: DataFrame, length_col: str, checksum_col: str
) -> DataFrame:
    """Replace the ``text`` column with its length and SHA-256 checksum."""
    return df.withColumns(
        {length_col: F.length("text").cast("bigint"), checksum_col: F.sha2("text", 256)}
    ).drop("text")
