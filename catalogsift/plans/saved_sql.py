"""DuckDB SQL equivalents of the jobs in `saved`."""

from catalogsift.plans.common_sql import (
    DETAILED_HITS,
    FLAT_ENTITY,
    FLAT_HITS,
    FLAT_USER_DB,
    ONLINE_USER_DB,
    PARENTS,
    searched,
)

_CHECKED = """
filled AS (
    SELECT * REPLACE (coalesce(match_rule, 'all') AS match_rule,
                      coalesce(scope, if(profile = 'flat', 'body', 'names')) AS scope,
                      coalesce(include_system, false) AS include_system)
    FROM saved_searches),
typed AS (SELECT search_id, unnest(keywords) AS keyword FROM saved_searches),
checked AS (
    SELECT *, CASE
        WHEN coalesce(profile, '') NOT IN ('flat', 'detailed') THEN 'bad_profile'
        WHEN search_id NOT IN (SELECT search_id FROM typed) THEN 'no_keywords'
        WHEN search_id IN (SELECT search_id FROM typed
                           WHERE coalesce(length(keyword), 0) NOT BETWEEN 1 AND 128)
            THEN 'bad_keyword'
        WHEN search_id IN (SELECT search_id FROM typed
                           GROUP BY search_id, lower(keyword) HAVING count(*) > 1)
            THEN 'repeated_keyword'
        WHEN match_rule NOT IN ('all', 'any') THEN 'bad_match_rule'
        WHEN scope NOT IN ('body', 'both', 'names') OR (scope = 'names' AND profile = 'flat')
            THEN 'bad_scope'
        WHEN profile = 'flat' AND coalesce(db_list, '') = '' THEN 'no_databases' END AS problem
    FROM filled)"""

_ITEMS = r"""
items AS (
    SELECT search_id, profile, generate_subscripts(parts, 1)::INT AS item_no,
           trim(regexp_replace(unnest(parts), '[''\[\]]', '', 'g'), ' ') AS name
    FROM (SELECT *, string_split(db_list, ',') AS parts FROM saved_searches))"""

_COVERED = f"""{_ITEMS},
covered AS (
    SELECT search_id, db, collation_name, count(*)::INT AS times_listed
    FROM saved_searches LEFT JOIN items USING (search_id, profile)
    JOIN catalog_databases ON lower(db) = lower(name) OR (db_list IS NULL AND profile = 'detailed')
    WHERE (profile = 'flat' AND {FLAT_USER_DB}) OR (profile = 'detailed' AND {ONLINE_USER_DB})
    GROUP BY ALL)"""


def _results(profile: str, hits_cte: str, entity_cols: str, hit_filter: str) -> str:
    return f"""
WITH {_CHECKED}, {_COVERED}, keywords AS (SELECT DISTINCT keyword FROM typed),
{searched("true")}, {hits_cte},
wanted AS (
    SELECT DISTINCT search_id, {entity_cols}, keyword,
           if(match_rule = 'all', len(checked.keywords), 1) AS needed
    FROM checked JOIN typed USING (search_id) JOIN covered USING (search_id)
    JOIN hits USING (db, keyword)
    WHERE problem IS NULL AND profile = '{profile}' AND ({hit_filter})
      AND (scope = 'both' OR (scope = 'body') = ("set" = 1)))
SELECT search_id, {entity_cols}, list(keyword ORDER BY lower(keyword)) AS matched, count(*)::INT AS score
FROM wanted GROUP BY search_id, {entity_cols}, needed HAVING count(*) >= needed"""


SAVED_SEARCHES_VALIDATE = f"""
WITH {_CHECKED} SELECT search_id, match_rule, scope, include_system, problem FROM checked"""

DATABASE_LIST_ITEMS = f"""
WITH {_ITEMS}
SELECT search_id, item_no, name, CASE
    WHEN name = '' THEN 'empty'
    WHEN lower(name) IN ('master', 'model', 'msdb', 'tempdb')
      OR (lower(name) = 'ssisdb' AND profile IS DISTINCT FROM 'flat') THEN 'system'
    WHEN count(db) = 0 THEN 'unknown'
    WHEN count(collation_name) = 0 THEN 'offline'
    ELSE 'online' END AS status
FROM items LEFT JOIN catalog_databases ON lower(db) = lower(name)
GROUP BY search_id, item_no, name, profile"""

SAVED_SEARCHES_DATABASES = f"WITH {_COVERED} FROM covered"

SAVED_SEARCHES_RUN_FLAT = _results("flat", FLAT_HITS, FLAT_ENTITY, "true")

SAVED_SEARCHES_RUN_DETAILED = _results(
    "detailed",
    DETAILED_HITS,
    f'{FLAT_ENTITY}, {PARENTS}, "set"',
    "include_system OR NOT is_system",
)


def _build_pooled_report_sql(
    profile: str,
    hits_cte: str,
    entity_cols: str,
    hit_filter: str,
    pool_keys: str,
    rank_window: str,
) -> str:
    weight_expr = "times_listed" if profile == "detailed" else "1"
    return f"""
WITH {_CHECKED}, {_COVERED}, keywords AS (SELECT DISTINCT keyword FROM typed),
{searched("true")}, {hits_cte},
wanted AS MATERIALIZED (
    SELECT search_id, {entity_cols}, keyword, match_rule, {weight_expr} AS weight, [{pool_keys}] AS pool
    FROM checked JOIN typed USING (search_id) JOIN covered USING (search_id)
    JOIN hits USING (db, keyword)
    WHERE problem IS NULL AND profile = '{profile}' AND ({hit_filter})
      AND (scope = 'both' OR (scope = 'body') = ("set" = 1))),
counts AS (
    SELECT search_id, pool, match_rule, keyword, sum(weight) AS n
    FROM (SELECT DISTINCT search_id, pool, match_rule FROM wanted) JOIN typed USING (search_id)
    LEFT JOIN wanted USING (search_id, pool, match_rule, keyword) GROUP BY ALL),
pools AS (
    SELECT search_id, pool, list(keyword ORDER BY lower(keyword)) FILTER (n > 0) AS matched,
           list(n IS NOT NULL ORDER BY lower(keyword)) AS flags,
           list(n) FILTER (n > 0) AS factors
    FROM counts GROUP BY search_id, pool, match_rule
    HAVING match_rule = 'any' OR count(n) = count(*))
SELECT search_id, {entity_cols}, matched,
       try(list_reduce(factors, lambda a, b: a * b)::BIGINT) AS multiplicity,
       rank() OVER ({rank_window}) AS sort_rank
FROM (SELECT DISTINCT search_id, {entity_cols}, pool FROM wanted) JOIN pools USING (search_id, pool)"""


FLAT_POOLED_REPORT = _build_pooled_report_sql(
    "flat",
    FLAT_HITS,
    FLAT_ENTITY,
    "true",
    "lower(object_name)",
    """PARTITION BY search_id ORDER BY list_position(['P', 'V', 'IF', 'FN'], type) NULLS LAST,
       type, len(matched) DESC, flags, lower(object_name)""",
)

DETAILED_POOLED_REPORT = _build_pooled_report_sql(
    "detailed",
    DETAILED_HITS,
    f'{FLAT_ENTITY}, {PARENTS}, "set"',
    "include_system OR NOT is_system",
    """db, "set"::VARCHAR, lower(object_name), lower(coalesce(parent_object_name, ''))""",
    """PARTITION BY search_id, db
       ORDER BY list_position(['P', 'V', 'IF', 'FN', 'U'], coalesce(parent_type, type)) NULLS LAST,
       coalesce(parent_type, type), len(matched) DESC, flags,
       lower(coalesce(parent_object_name, object_name)), lower(object_name)""",
)
