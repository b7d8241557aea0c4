"""Validate and resolve a table of saved searches, and run them together in one plan."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from catalogsift.concurrency import run_concurrently
from catalogsift.functions.names import parse_list_items
from catalogsift.functions.patterns import MAX_KEYWORD_LENGTH
from catalogsift.operators.databases import (
    DETAILED,
    FLAT,
    PROFILES,
    DatabaseScope,
    is_searchable,
    is_system_database,
)
from catalogsift.operators.entities import SYSTEM_TABLE
from catalogsift.operators.hits import (
    BROKER,
    COLUMN,
    DETAILED_ENTITY,
    FLAT_ENTITY,
    NAME,
    SETS_BY_SCOPE,
    detailed_hits,
    object_hits,
    searchable_values,
    shown_flat,
    to_detailed_hits,
)
from catalogsift.operators.matching import keyword_table
from catalogsift.operators.report import (
    MATCH_RULES,
    multiplicity,
    order_detailed,
    order_flat,
)
from catalogsift.operators.screens import split_by_hash
from catalogsift.operators.search import FLAT_SCOPES
from catalogsift.sources.snapshot import Catalog
from catalogsift.sources.workspace import stash

# Maximum number of fragments and names whose hits are fanned out by a single task.
VALUES_PER_TASK = 250_000

_SEARCH = ["search_id", "needed"]
_WANTED = ["db", "set", "keyword"]
_ENTITY = {FLAT: FLAT_ENTITY, DETAILED: DETAILED_ENTITY}


def validate_searches(searches: DataFrame) -> DataFrame:
    """Fill in defaults and add ``problem``, each search's first validation error or null."""
    is_flat = F.col("profile").eqNullSafe(FLAT)
    with_defaults = searches.withColumns(
        {
            "match_rule": F.coalesce("match_rule", F.lit("all")),
            "scope": F.coalesce("scope", F.when(is_flat, "body").otherwise("names")),
            "include_system": F.coalesce("include_system", F.lit(False)),
        }
    )
    keyword_count = F.array_size("keywords")
    valid_keywords = F.filter(
        "keywords", lambda kw: F.length(kw).between(1, MAX_KEYWORD_LENGTH)
    )
    distinct_keywords = F.array_distinct(
        F.transform("keywords", lambda kw: F.lower(kw))
    )
    scope = F.col("scope")
    validation_error = (
        F.when(F.isnull("profile") | ~F.col("profile").isin(*PROFILES), "bad_profile")
        .when(keyword_count.isNull() | (keyword_count == 0), "no_keywords")
        .when(F.array_size(valid_keywords) < keyword_count, "bad_keyword")
        .when(F.array_size(distinct_keywords) < keyword_count, "repeated_keyword")
        .when(~F.col("match_rule").isin(*MATCH_RULES), "bad_match_rule")
        .when(
            ~scope.isin(*SETS_BY_SCOPE) | (is_flat & ~scope.isin(*FLAT_SCOPES)),
            "bad_scope",
        )
        .when(is_flat & (F.coalesce("db_list", F.lit("")) == ""), "no_databases")
    )
    return with_defaults.withColumn("problem", validation_error)


def parse_database_lists(searches: DataFrame) -> DataFrame:
    """Explode each search's ``db_list`` into rows with ``item_no`` and the cleaned ``name``."""
    items = F.posexplode(parse_list_items(F.col("db_list"))).alias("item_no", "name")
    exploded = searches.select("search_id", "profile", items)
    return exploded.withColumn("item_no", F.col("item_no") + 1)


def classify_list_items(searches: DataFrame, databases: DataFrame) -> DataFrame:
    """Return each list item's ``status``: empty, system, unknown, offline or online."""
    known_dbs = databases.groupBy(F.lower("db").alias("lowered")).agg(
        F.bool_or(F.isnotnull("collation_name")).alias("online")
    )
    is_system = F.when(
        F.col("profile") == FLAT, is_system_database("name", FLAT)
    ).otherwise(is_system_database("name", DETAILED))
    status = (
        F.when(F.col("name") == "", "empty")
        .when(is_system, "system")
        .when(F.isnull("online"), "unknown")
        .when(F.col("online"), "online")
        .otherwise("offline")
    )
    items = parse_database_lists(searches).join(
        known_dbs, F.lower("name") == F.col("lowered"), "left"
    )
    return items.select("search_id", "item_no", "name", status.alias("status"))


def resolve_databases(searches: DataFrame, databases: DataFrame) -> DataFrame:
    """Return one row per search and database that it covers, with ``times_listed``.

    Each database has two join keys: its lowercase name, and null, which is the selector used by a
    detailed search without a database list.
    """
    is_flat = F.col("profile") == FLAT
    requested = (
        searches.filter(
            (is_flat & F.isnotnull("db_list")) | (F.col("profile") == DETAILED)
        )
        .withColumn("item", F.explode_outer(parse_list_items(F.col("db_list"))))
        .groupBy("search_id", "profile", F.lower("item").alias("selector"))
        .agg(F.count("*").cast("int").alias("times_listed"))
    )
    available = databases.withColumn(
        "answers_to", F.explode(F.array(F.lower("db"), F.lit(None)))
    )
    return (
        requested.join(available, F.col("selector").eqNullSafe(F.col("answers_to")))
        .filter(F.when(is_flat, is_searchable(FLAT)).otherwise(is_searchable(DETAILED)))
        .select("search_id", "db", "collation_name", "times_listed")
    )


def run_searches(
    catalog: Catalog,
    searches: DataFrame,
    profiles: Collection[str] = PROFILES,
    pool_names: bool = False,
) -> dict[str, DataFrame]:
    """Run all valid searches and return their results by profile; invalid ones are skipped.

    The catalog is scanned once for the distinct keywords, across the databases and sets that any
    search covers. Each hit is then joined to the searches that request it. ``matched`` lists an
    entity's matched keywords and ``score`` counts them. With ``pool_names``, entities with the same
    name share their keywords, and results are sorted and have ``multiplicity`` and ``sort_rank``
    instead of ``score``.
    """
    selected_searches = searches.filter(F.col("profile").isin(*profiles))
    criteria = stash(_expand_search_criteria(catalog, selected_searches), "wanted-hits")
    lookups = {
        "databases": lambda: DatabaseScope(
            catalog.databases.join(criteria, "db", "left_semi")
        ),
        "sets": lambda: criteria.agg(F.collect_set("set")).first()[0] or [NAME],
    }
    databases, sets = run_concurrently(
        criteria.sparkSession, lambda name: lookups[name](), lookups
    ).values()
    keywords = keyword_table(criteria.select("keyword").distinct())

    all_hits = object_hits(catalog, databases, keywords, sets).join(
        criteria, _WANTED, "left_semi"
    )
    if len(profiles) > 1:
        all_hits = stash(all_hits, "hits")
    value_count = databases.restrict(
        searchable_values(databases.pruning(catalog), sets)
    ).count()
    min_partitions = int(criteria.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(min_partitions, value_count // VALUES_PER_TASK + 1)

    def get_profile_hits(profile: str) -> DataFrame:
        return (
            all_hits
            if len(profiles) == 1
            else _filter_hits_for_profile(profile, all_hits, criteria, catalog)
        )

    def join_to_searches(hits: DataFrame, profile: str) -> DataFrame:
        partition_cols = _pool_key(profile) if pool_names else _ENTITY[profile]
        return _fan_out_hits(
            hits,
            partition_cols,
            criteria.filter(F.col("profile") == profile),
            num_partitions,
        )

    results = {}
    if FLAT in profiles:
        search_hits = join_to_searches(
            shown_flat(get_profile_hits(FLAT), catalog), FLAT
        )
        results[FLAT] = (
            _pooled_flat(search_hits)
            if pool_names
            else _results(search_hits, FLAT_ENTITY)
        )
    if DETAILED in profiles:
        parents = _prune_to_parent_candidates(catalog, databases)
        hits = to_detailed_hits(
            get_profile_hits(DETAILED), catalog, include_system=True, parents=parents
        )
        if BROKER in sets:
            hits = hits.unionByName(
                detailed_hits(catalog, databases, keywords, [BROKER])
            )
        owner_type = F.when(F.col("set") == COLUMN, F.col("parent_type")).otherwise(
            F.col("type")
        )
        is_included = F.col("include_system") | (owner_type != SYSTEM_TABLE)
        search_hits = join_to_searches(hits, DETAILED).filter(is_included)
        results[DETAILED] = (
            _pooled_detailed(search_hits)
            if pool_names
            else _results(search_hits, DETAILED_ENTITY)
        )
    return results


def _expand_search_criteria(catalog: Catalog, searches: DataFrame) -> DataFrame:
    """Return one row per valid search, database, set and keyword.

    ``needed`` is the number of keywords required for a match.
    """
    valid_searches = validate_searches(searches).filter(F.isnull("problem"))
    min_matches = F.when(F.col("match_rule") == "all", F.size("keywords")).otherwise(1)
    set_exprs = (
        F.when(F.col("scope") == scope, F.lit(list(set_ids)))
        for scope, set_ids in SETS_BY_SCOPE.items()
    )
    return (
        valid_searches.join(resolve_databases(searches, catalog.databases), "search_id")
        .withColumn("set", F.explode(F.coalesce(*set_exprs).cast("array<tinyint>")))
        .select("*", F.posexplode(_sort_keywords("keywords")).alias("place", "keyword"))
        .withColumn("needed", min_matches)
        .select(
            *_SEARCH, "profile", "include_system", "times_listed", "place", *_WANTED
        )
    )


def _filter_hits_for_profile(
    profile: str, hits: DataFrame, criteria: DataFrame, catalog: Catalog
) -> DataFrame:
    """Filter hits to one profile's criteria. The database filter also prunes the joined objects."""
    profile_criteria = criteria.filter(F.col("profile") == profile)
    databases = DatabaseScope(
        catalog.databases.join(profile_criteria, "db", "left_semi")
    )
    return databases.restrict(hits).join(profile_criteria, _WANTED, "left_semi")


def _prune_to_parent_candidates(catalog: Catalog, databases: DatabaseScope) -> Catalog:
    """Drop most childless objects from the catalog, unless its objects need no shuffle anyway."""
    if catalog.hubs is not None:
        return catalog
    objects = databases.restrict(catalog.objects)
    parent_keys = objects.select("db", F.col("parent_object_id").alias("object_id"))
    return catalog.replacing(catalog_objects=split_by_hash(objects, parent_keys)[0])


def _fan_out_hits(
    hits: DataFrame,
    partition_cols: Sequence[Column | str],
    criteria: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Join hits to the searches requesting them, adding the hash of ``partition_cols`` as ``home``.

    Hits are repartitioned on ``home`` before the join fans them out. As long as ``criteria`` is
    small enough for Spark to broadcast, the joined rows are grouped without another shuffle. The
    partition count is explicit because Spark would base it only on the compressed size of the hits.
    """
    hashed = hits.withColumn("home", F.hash(*partition_cols))
    return hashed.repartition(num_partitions, "home").join(criteria, _WANTED)


def _results(search_hits: DataFrame, entity_cols: Sequence[str]) -> DataFrame:
    """Return each entity that satisfies its search, with its ``matched`` keywords.

    A window sorts each row once. A collecting aggregation would sort it twice and store the
    entity in both the key and the value.
    """
    window = Window.partitionBy("home", "search_id", *entity_cols).orderBy("place")
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "held": F.collect_set("keyword").over(full_frame),
        "number": F.row_number().over(window),
    }
    matched = _sort_keywords("held")
    score = F.size("held")
    return (
        search_hits.withColumns(window_cols)
        .filter((F.col("number") == 1) & (score >= F.col("needed")))
        .select(
            "search_id", *entity_cols, matched.alias("matched"), score.alias("score")
        )
    )


def _pool_key(profile: str) -> list[Column | str]:
    """Return the grouping key for entities that share their keywords."""
    if profile == FLAT:
        return [F.lower("object_name")]
    parent_name = F.lower(F.coalesce("parent_object_name", F.lit("")))
    return ["db", "set", F.lower("object_name"), parent_name]


def _pooled_flat(search_hits: DataFrame) -> DataFrame:
    pooled = _aggregate_pools(
        search_hits, FLAT_ENTITY, _pool_key(FLAT), weight=F.lit(1)
    )
    return order_flat(pooled, ["search_id"]).drop("flags", "score")


def _pooled_detailed(search_hits: DataFrame) -> DataFrame:
    pooled = _aggregate_pools(
        search_hits, DETAILED_ENTITY, _pool_key(DETAILED), weight=F.col("times_listed")
    )
    return order_detailed(pooled, ["search_id"]).drop("flags", "score")


def _aggregate_pools(
    search_hits: DataFrame,
    entity_cols: Sequence[str],
    pool: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Return each entity whose pool satisfies its search, with the pool's ``matched`` keywords.

    A pool groups the case variants of one name and is aggregated by windows within its ``home``
    partition, without a shuffle. Keywords vary by search, so ``flags`` stores the negated positions
    of the matched keywords, which sort in the same order as per-keyword flags.
    """
    pool_window = Window.partitionBy("home", "search_id", "pool")
    hit_cols = ["entity", "set", "place"]
    hit_window = pool_window.orderBy(*hit_cols)
    keyword_window = pool_window.orderBy("place")
    pool_frame = keyword_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    keyword_frame = keyword_window.rangeBetween(Window.currentRow, Window.currentRow)

    def differs_from_previous(name: str, window: WindowSpec) -> Column:
        return ~F.lag(name).over(window).eqNullSafe(F.col(name))

    structs = [F.struct(*entity_cols).alias("entity"), F.struct(*pool).alias("pool")]
    keyword_stats = F.when(
        F.col("opens_keyword"), F.struct("place", "keyword", "count")
    )
    return (
        search_hits.select(
            "home", *_SEARCH, *structs, "set", "place", "keyword", "times_listed"
        )
        .withColumns(
            {
                f"new_{name}": differs_from_previous(name, hit_window)
                for name in hit_cols
            }
        )
        .filter(F.col("new_entity") | F.col("new_set") | F.col("new_place"))
        .withColumn("count", F.sum(weight).over(keyword_frame))
        .withColumn("opens_keyword", differs_from_previous("place", keyword_window))
        .withColumn("held", F.collect_list(keyword_stats).over(pool_frame))
        .filter(F.col("new_entity") & (F.size("held") >= F.col("needed")))
        .select(
            "search_id",
            "entity.*",
            F.col("held.keyword").alias("matched"),
            multiplicity(F.col("held.count")),
            F.transform("held.place", lambda position: -position).alias("flags"),
            F.size("held").alias("score"),
        )
    )


def _sort_keywords(keywords: str) -> Column:
    with_sort_key = F.transform(
        keywords, lambda kw: F.struct(F.lower(kw), kw.alias("word"))
    )
    return F.sort_array(with_sort_key)["word"]
