"""Flat and detailed keyword searches."""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsift.operators.databases import (
    DETAILED,
    FLAT,
    DatabaseList,
    DatabaseScope,
    select_databases,
    times_listed,
)
from catalogsift.operators.full_collations import FullCollations
from catalogsift.operators.hits import (
    DETAILED_ENTITY,
    FLAT_ENTITY,
    SETS_BY_SCOPE,
    detailed_hits,
    flat_hits,
)
from catalogsift.operators.matching import Keywords, keyword_list
from catalogsift.operators.report import (
    MATCH_RULES,
    apply_match_rule,
    keyword_matrix,
    select_keyword_flags,
    order_detailed,
    order_flat,
    pooled_matrix,
)
from catalogsift.sources.snapshot import Catalog

FLAT_SCOPES = ("body", "both")


def search_flat(
    catalog: Catalog,
    keywords: Iterable[str],
    databases: DatabaseList = None,
    *,
    match: str = "all",
    scope: str = "body",
    all_databases: bool = False,
    pool_names: bool = False,
    ranked: bool | None = None,
    full_collations: bool = False,
) -> DataFrame:
    """Find objects and columns that match the keywords, ranked across all databases.

    Hits in an object's name and text are combined. Columns are reported as
    ``schema.owner.column``. System tables and offline databases are included.

    Args:
        catalog: The snapshot to search.
        keywords: Patterns in which ``%`` matches any sequence of characters and ``_`` exactly one.
        databases: Database names to search, as a list or a comma-separated string.
        match: Whether to require ``all`` or ``any`` of the keywords.
        scope: ``body`` for source text, or ``both`` to include object and column names.
        all_databases: Search every user database; mutually exclusive with ``databases``.
        pool_names: Share matched keywords among entities with the same name in any database, and
            add their ``multiplicity``.
        ranked: Sort the rows and add ``sort_rank``. Defaults to true unless names are pooled.
        full_collations: Use each database's language-specific collation, not the three basic rules.

    Returns:
        ``db``, ``object_name``, ``type``, ``type_desc``, a flag per keyword, and ``sort_rank``.

    Raises:
        ValueError: If the keywords or an option are invalid, or the database list is missing.
    """
    matcher = keyword_list(keywords)
    _check_option("match", match, MATCH_RULES)
    _check_option("scope", scope, FLAT_SCOPES)
    if bool(databases) == all_databases or (all_databases and databases is not None):
        raise ValueError(
            "give either a non-empty list of databases or all_databases=True"
        )

    selected_dbs = select_databases(catalog.databases, FLAT, databases)
    hits = flat_hits(
        catalog,
        *_resolve_scope_and_keywords(selected_dbs, matcher, full_collations),
        SETS_BY_SCOPE[scope],
    )
    words = matcher.words
    if pool_names:
        matrix = pooled_matrix(
            hits, FLAT_ENTITY, words, [F.lower("object_name")], F.lit(1)
        )
    else:
        matrix = keyword_matrix(hits, FLAT_ENTITY, words)
    report, trailing_cols = _finalize_report(
        apply_match_rule(matrix, words, match), order_flat, pool_names, ranked
    )
    return select_keyword_flags(report, words, FLAT_ENTITY, trailing_cols)


def search_detailed(
    catalog: Catalog,
    keywords: Iterable[str],
    databases: DatabaseList = None,
    *,
    match: str = "all",
    scope: str = "names",
    include_system: bool = False,
    pool_names: bool = False,
    ranked: bool | None = None,
    full_collations: bool = False,
) -> DataFrame:
    """Find objects, columns and broker entities that match the keywords, with their parents.

    ``set`` identifies where the match occurred: 1 source text, 2 object name, 3 column name,
    4 broker name. Hits in different sets are never combined. Offline databases are skipped.

    Args:
        catalog: The snapshot to search.
        keywords: Patterns in which ``%`` matches any sequence of characters and ``_`` exactly one.
        databases: Database names to search, as a list or a comma-separated string. ``None`` selects
            every user database; an empty list selects none.
        match: Whether to require ``all`` or ``any`` of the keywords.
        scope: ``names``, ``body`` for source text, or ``both``.
        include_system: Also search system tables and their columns.
        pool_names: Share matched keywords among entities with the same database, set, name and
            parent name, and add their ``multiplicity``, which counts a database once per listing.
        ranked: Sort the rows and add ``sort_rank``. Defaults to true unless names are pooled.
        full_collations: Use each database's language-specific collation, not the three basic rules.

    Returns:
        ``db``, the entity's and its parent's name, type and type description, a flag per keyword,
        ``set``, and ``sort_rank`` within the database.

    Raises:
        ValueError: If the keywords or an option are invalid.
    """
    matcher = keyword_list(keywords)
    _check_option("match", match, MATCH_RULES)
    _check_option("scope", scope, SETS_BY_SCOPE)
    _check_option("include_system", include_system, (False, True))

    selected_dbs = select_databases(catalog.databases, DETAILED, databases)
    scope_and_keywords = _resolve_scope_and_keywords(
        selected_dbs, matcher, full_collations
    )
    hits = detailed_hits(
        catalog, *scope_and_keywords, SETS_BY_SCOPE[scope], include_system
    )
    words = matcher.words
    if pool_names:
        parent_name = F.lower(F.coalesce("parent_object_name", F.lit("")))
        pool_cols = ["db", "set", F.lower("object_name"), parent_name]
        matrix = pooled_matrix(
            hits, DETAILED_ENTITY, words, pool_cols, times_listed("db", databases)
        )
    else:
        matrix = keyword_matrix(hits, DETAILED_ENTITY, words)
    matches = apply_match_rule(matrix, words, match)
    report, trailing_cols = _finalize_report(
        matches, order_detailed, pool_names, ranked
    )
    return select_keyword_flags(
        report, words, DETAILED_ENTITY[:-1], ["set", *trailing_cols]
    )


def _resolve_scope_and_keywords(
    databases: DataFrame, keywords: Keywords, full_collations: bool
) -> tuple[DatabaseScope, Keywords]:
    if not full_collations:
        return DatabaseScope(databases), keywords
    collations = FullCollations(databases)
    return collations.scope, collations.keywords(keywords.table(databases.sparkSession))


def _finalize_report(
    report: DataFrame,
    rank_fn: Callable[[DataFrame], DataFrame],
    is_pooled: bool,
    ranked: bool | None,
) -> tuple[DataFrame, list[str]]:
    """Return the report, ranked if requested, and the names of its trailing columns."""
    trailing_cols = ["multiplicity"] if is_pooled else []
    is_ranked = not is_pooled if ranked is None else ranked
    return (
        (rank_fn(report), [*trailing_cols, "sort_rank"])
        if is_ranked
        else (report, trailing_cols)
    )


def _check_option(name: str, value: object, choices: Collection[object]) -> None:
    if value not in tuple(choices):
        raise ValueError(f"{name} must be one of {list(choices)}, not {value!r}")
