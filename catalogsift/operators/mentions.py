"""Find references between objects by searching all source text for every object name at once.

Text is lowercased, stripped of brackets and split into *tokens*, the maximal runs of letters,
digits, underscores and dots. Tokens are counted per object and then joined to names, so the cost
scales with the size of the text rather than the number of names.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogsift.functions.names import qualify_name
from catalogsift.functions.patterns import validate_keywords
from catalogsift.functions.text import DOTTED_NAME_CHARS, contains_any
from catalogsift.functions.tokenizer import Tokenizer, filter_chunks
from catalogsift.operators.changes import VERSION_COLUMNS, is_drop, latest_changes
from catalogsift.operators.databases import exclude_system_databases
from catalogsift.operators.entities import distinct_objects, join_schemas, named_objects
from catalogsift.operators.skew import join_salted
from catalogsift.operators.texts import Passages
from catalogsift.sources.schemas import OBJECT_KEY
from catalogsift.sources.snapshot import Catalog
from catalogsift.sources.workspace import checkpoint, stash

# Tables, views, procedures and functions: the object types that are referenced by name.
CALLABLE_TYPES = ("U", "V", "P", "FN", "IF", "TF")

_STRIP_BRACKETS = r"[\[\]]", ""
_DOTTED_PATTERN = r"\."
_TWO_PART_PATTERN = r"^[^.]*\.[^.]+$"
_THREE_PART_PATTERN = r"^[^.]+\.[^.]+\.[^.]+$"


def find_object_references(catalog: Catalog) -> DataFrame:
    """Count ``schema.name`` references from ``from_id`` to ``to_id`` in each user database."""
    return _resolve_references(
        _count_tokens(exclude_system_databases(catalog.definitions), _DOTTED_PATTERN),
        catalog,
    )


def find_objects_by_name(catalog: Catalog, keywords: Iterable[str]) -> DataFrame:
    """Return the keys of user database objects whose unqualified name contains a keyword.

    Matching is literal and case-insensitive.
    """
    literals = [keyword.lower() for keyword in validate_keywords(keywords)]
    matched_objects = exclude_system_databases(catalog.objects).filter(
        contains_any(F.lower("name"), literals)
    )
    return matched_objects.select(*OBJECT_KEY).distinct()


def find_unresolved_references(catalog: Catalog) -> DataFrame:
    """Find two-part tokens whose schema exists in their database but whose object does not."""
    schemas = catalog.schemas.select("db", F.lower("name").alias("schema"))
    return (
        _count_tokens(exclude_system_databases(catalog.definitions), _TWO_PART_PATTERN)
        .withColumn("schema", _first_name_part("token"))
        .join(schemas, ["db", "schema"], "left_semi")
        .join(_name_tokens(catalog), ["db", "token"], "left_anti")
        .select(*OBJECT_KEY, F.col("token").alias("missing_name"), "mentions")
    )


def find_cross_database_references(catalog: Catalog) -> DataFrame:
    """Count three-part references from each database to each other database in the catalog."""
    known_databases = catalog.databases.select(F.lower("db").alias("target_db"))
    return (
        _count_tokens(
            exclude_system_databases(catalog.definitions), _THREE_PART_PATTERN
        )
        .withColumn("target_db", _first_name_part("token"))
        .filter(F.col("target_db") != F.lower("db"))
        .join(known_databases, "target_db", "left_semi")
        .groupBy("db", "target_db")
        .agg(
            F.count_distinct("object_id").alias("objects"),
            F.count_distinct("token").alias("targets"),
            F.sum("mentions").alias("mentions"),
        )
    )


def find_unreferenced_objects(catalog: Catalog) -> DataFrame:
    """Find tables, views and routines in user databases that no other object references.

    An object can be referenced by its unqualified name or ``schema.name`` within its database, and
    by ``db.schema.name`` from anywhere. The minimum and maximum referencing ids are enough to tell
    whether *another* object uses a token, so even a token used everywhere aggregates to one row.
    """
    candidates = checkpoint(
        exclude_system_databases(named_objects(catalog, "type"))
        .filter(F.col("type").isin(*CALLABLE_TYPES))
        .select(*OBJECT_KEY, "name", "object_name", "type")
    )
    referrers = stash(
        _count_tokens(catalog.definitions)
        .groupBy("db", "token")
        .agg(F.min("object_id").alias("lowest"), F.max("object_id").alias("highest")),
        "token-users",
    )
    local_names = F.explode(F.array(F.lower("name"), F.lower("object_name")))
    full_name = F.lower(qualify_name("db", "object_name"))
    has_other_referrer = F.expr("lowest != object_id OR highest != object_id")
    referenced_locally = (
        candidates.select(*OBJECT_KEY, local_names.alias("token"))
        .join(referrers, ["db", "token"])
        .filter(has_other_referrer)
    )
    three_part_referrers = referrers.filter(
        F.col("token").like("%.%.%")
    ).withColumnRenamed("db", "user_db")
    referenced_by_full_name = (
        candidates.select(*OBJECT_KEY, full_name.alias("token"))
        .join(three_part_referrers, "token")
        .filter(has_other_referrer | (F.col("user_db") != F.col("db")))
    )
    referenced = referenced_locally.select(*OBJECT_KEY).unionByName(
        referenced_by_full_name.select(*OBJECT_KEY)
    )
    return candidates.join(referenced, OBJECT_KEY, "left_anti").drop("name")


def find_column_references(catalog: Catalog, keywords: Iterable[str]) -> DataFrame:
    """Find references to columns whose name contains a literal keyword.

    An object must reference both the column and its owning object. ``uses`` counts whole-word
    occurrences of the column name in the text of ``from_id``.
    """
    literals = [keyword.lower() for keyword in validate_keywords(keywords)]
    token_pattern = "|".join([_DOTTED_PATTERN, *map(re.escape, literals)])
    tokens = stash(
        _count_tokens(exclude_system_databases(catalog.definitions), token_pattern),
        "tokens",
    )
    words = (
        tokens.filter(contains_any(F.col("token"), literals))
        .withColumn("word", F.explode(F.split("token", _DOTTED_PATTERN)))
        .filter(contains_any(F.col("word"), literals))
        .groupBy("db", F.col("object_id").alias("from_id"), "word")
        .agg(F.sum("mentions").alias("uses"))
    )
    columns = (
        catalog.columns.select(
            "db",
            F.col("object_id").alias("to_id"),
            F.col("name").alias("column_name"),
            F.lower("name").alias("word"),
        )
        .filter(contains_any(F.col("word"), literals))
        .distinct()
    )
    columns = stash(columns, "columns")
    words = stash(words, "words")
    referrers = words.select("db", F.col("from_id").alias("object_id")).distinct()
    references = _resolve_references(
        join_salted(tokens, referrers, OBJECT_KEY, spread_by=["token"]), catalog
    )
    return _join_referenced_columns(references, columns, words).select(
        "db", F.col("to_id").alias("owner_id"), "column_name", "from_id", "uses"
    )


def find_broken_references(catalog: Catalog, changes: DataFrame) -> DataFrame:
    """Find references to dropped or renamed objects that remain after applying all changes.

    ``missing_name`` is a ``schema.name`` that was in the snapshot but no longer exists.
    ``change_id`` is the latest change to the last object with that name, and ``fate`` indicates
    whether that object was dropped or renamed.
    """
    latest = stash(latest_changes(exclude_system_databases(changes)), "latest-changes")
    upserts = latest.filter(~is_drop())

    old_names = _name_tokens(catalog).withColumnRenamed("to_id", "object_id")
    new_names = join_schemas(upserts, catalog).select(
        "db", F.lower("object_name").alias("token")
    )
    removal_reason = F.when(is_drop(), "dropped").otherwise("renamed").alias("fate")
    removed_names = (
        old_names.join(
            latest.select(*OBJECT_KEY, *VERSION_COLUMNS, removal_reason),
            OBJECT_KEY,
            "left",
        )
        .unionByName(new_names, allowMissingColumns=True)
        .groupBy("db", "token")
        .agg(
            F.bool_or(F.isnull("fate")).alias("still_borne"),
            F.max(F.struct(*VERSION_COLUMNS, "fate")).alias("last"),
        )
        .filter(~F.col("still_borne"))
    )
    # Avoid an anti-join: the optimizer would push it down to the fragments and shuffle their text.
    unchanged_tokens = (
        _count_tokens(exclude_system_databases(catalog.definitions), _DOTTED_PATTERN)
        .join(latest.select(*OBJECT_KEY, "action"), OBJECT_KEY, "left")
        .filter(F.isnull("action"))
        .drop("action")
    )
    return (
        unchanged_tokens.unionByName(
            _count_tokens(upserts.withColumn("seq", F.lit(1)), _DOTTED_PATTERN)
        )
        .join(stash(removed_names, "lost-names"), ["db", "token"])
        .withColumnRenamed("token", "missing_name")
        .select(*OBJECT_KEY, "missing_name", "mentions", "last.fate", "last.change_id")
    )


def filter_schema_qualified(tokens: DataFrame, catalog: Catalog) -> DataFrame:
    """Keep rows whose ``token`` has a schema prefix; most dotted tokens are ``alias.column``."""
    prefixes = catalog.schemas.select(
        "db", _first_name_part(F.lower("name")).alias("prefix")
    )
    prefixed_tokens = tokens.withColumn("prefix", _first_name_part("token"))
    return prefixed_tokens.join(prefixes, ["db", "prefix"], "left_semi").drop("prefix")


def _count_tokens(definitions: DataFrame, pattern: str = ".") -> DataFrame:
    """Count ``mentions`` per object of each ``token`` containing a match for the regex ``pattern``.

    When only dotted tokens are requested, all other text is filtered out before the shuffle.
    """
    pruned_text = (
        filter_chunks("text", ".")
        if pattern in (_DOTTED_PATTERN, _TWO_PART_PATTERN, _THREE_PART_PATTERN)
        else None
    )
    tokenizer = Tokenizer(DOTTED_NAME_CHARS, pattern, rewrites=(_STRIP_BRACKETS,))
    token_counts = Passages(definitions, thinned=pruned_text).words(tokenizer)
    return token_counts.toDF(*OBJECT_KEY, "token", "mentions")


def _first_name_part(token: Column | str) -> Column:
    return F.substring_index(token, ".", 1)


def _name_tokens(catalog: Catalog) -> DataFrame:
    return named_objects(catalog).select(
        "db", F.lower("object_name").alias("token"), F.col("object_id").alias("to_id")
    )


def _resolve_references(tokens: DataFrame, catalog: Catalog) -> DataFrame:
    """Resolve the tokens of known objects to references, excluding self-references.

    Both joins are salted against skew: one object may be referenced by, or reference, all others.
    """
    qualified_tokens = stash(filter_schema_qualified(tokens, catalog), "names")
    resolved = join_salted(
        qualified_tokens,
        _name_tokens(catalog),
        ["db", "token"],
        spread_by=["object_id"],
    )
    non_self_refs = resolved.filter(F.col("object_id") != F.col("to_id"))
    references = join_salted(
        non_self_refs,
        distinct_objects(catalog),
        OBJECT_KEY,
        ["token"],
        among=qualified_tokens,
    )
    return references.select(
        "db", F.col("object_id").alias("from_id"), "to_id", "mentions"
    )


def _join_referenced_columns(
    references: DataFrame, columns: DataFrame, words: DataFrame
) -> DataFrame:
    """Join each reference to the target's columns that appear as a ``word`` in the source's text.

    A heavily referenced table may have many columns, and a text with many references may have many
    words. To limit join fan-out, each reference is joined first to whichever side has fewer rows.
    """
    target_key = ["db", "to_id"]
    source_key = ["db", "from_id"]
    references = checkpoint(references)
    column_counts = columns.groupBy(target_key).agg(F.count("*").alias("columns"))
    word_counts = words.groupBy(source_key).agg(F.count("*").alias("words"))
    sized_refs = join_salted(
        references, column_counts, target_key, spread_by=["from_id"]
    )
    sized_refs = join_salted(
        sized_refs, word_counts, source_key, spread_by=["to_id"], among=references
    )
    is_narrow = (F.col("columns") <= F.col("words")).alias("is_narrow")
    sized_refs = checkpoint(sized_refs.select(*target_key, "from_id", is_narrow))
    by_columns = join_salted(
        sized_refs.filter("is_narrow"), columns, target_key, spread_by=["from_id"]
    )
    by_columns = join_salted(
        by_columns, words, [*source_key, "word"], spread_by=["to_id"]
    )
    by_words = join_salted(
        sized_refs.filter("NOT is_narrow"), words, source_key, spread_by=["to_id"]
    )
    by_words = join_salted(
        by_words, columns, [*target_key, "word"], spread_by=["from_id"]
    )
    return by_columns.unionByName(by_words)
