"""DuckDB SQL equivalents of the jobs in `searches`."""

from catalogsift.plans.common_sql import (
    DEAD_LOCK,
    DETAILED_HITS,
    FLAT_ENTITY,
    FLAT_HITS,
    FLAT_USER_DB,
    OBJECT_HITS,
    OBJECTS,
    ONLINE_USER_DB,
    PARENTS,
    TEXT_HITS,
    USER_DB,
    flags,
    holds,
    keywords,
    searched,
)

_ALL_KEYWORDS_FILTER = 'dead = 1 AND "lock" = 1'
_ORDER_BY_KEYWORDS = """
    coalesce(dead, 0) + coalesce("lock", 0) DESC, dead NULLS FIRST, "lock" NULLS FIRST"""
_ORDER_BY_TYPE = "list_position(['P', 'V', 'IF', 'FN'], type) NULLS LAST, type"


def _build_flat_report_sql(keyword_filter: str) -> str:
    return f"""
WITH {DEAD_LOCK}, {searched(FLAT_USER_DB)}, {FLAT_HITS}
SELECT *, rank() OVER (ORDER BY {_ORDER_BY_TYPE}, {_ORDER_BY_KEYWORDS}, lower(object_name)) AS sort_rank
FROM (SELECT {FLAT_ENTITY}, {flags("dead", "lock")} FROM hits GROUP BY ALL)
WHERE {keyword_filter}"""


def _build_detailed_report_sql(
    hit_filter: str, keyword_filter: str, db_filter: str = "true"
) -> str:
    return f"""
WITH {DEAD_LOCK}, {searched(f"{ONLINE_USER_DB} AND {db_filter}")}, {DETAILED_HITS}
SELECT *, rank() OVER (
    PARTITION BY db
    ORDER BY list_position(['P', 'V', 'IF', 'FN', 'U'], coalesce(parent_type, type)) NULLS LAST,
             coalesce(parent_type, type), {_ORDER_BY_KEYWORDS},
             lower(coalesce(parent_object_name, object_name)), lower(object_name)) AS sort_rank
FROM (SELECT {FLAT_ENTITY}, {PARENTS}, {flags("dead", "lock")}, "set"
      FROM hits WHERE {hit_filter} GROUP BY ALL)
WHERE {keyword_filter}"""


SEARCH_FLAT = f"""
WITH {keywords("key_word")},
{searched("lower(db) IN ('ledger_core', 'orders_eu', '-depot_fr')")}, {FLAT_HITS}
SELECT {FLAT_ENTITY}, 1::SMALLINT AS key_word,
       rank() OVER (ORDER BY {_ORDER_BY_TYPE}, lower(object_name)) AS sort_rank
FROM hits WHERE "set" = 1"""

SEARCH_FLAT_ALL_KEYWORDS = _build_flat_report_sql(_ALL_KEYWORDS_FILTER)

SEARCH_FLAT_ANY_KEYWORD = _build_flat_report_sql("true")

SEARCH_FLAT_POOLED = f"""
WITH {DEAD_LOCK}, {searched(FLAT_USER_DB)}, {FLAT_HITS}
SELECT DISTINCT {FLAT_ENTITY}, 1::SMALLINT AS dead, 1::SMALLINT AS "lock",
       count(*) FILTER (keyword = 'dead') OVER pool
       * count(*) FILTER (keyword = 'lock') OVER pool AS multiplicity
FROM hits
WINDOW pool AS (PARTITION BY lower(object_name))
QUALIFY multiplicity > 0"""

SEARCH_DETAILED = _build_detailed_report_sql(
    '"set" > 1 AND NOT is_system', _ALL_KEYWORDS_FILTER
)

SEARCH_DETAILED_BODIES = _build_detailed_report_sql(
    '"set" = 1 AND NOT is_system', _ALL_KEYWORDS_FILTER
)

SEARCH_DETAILED_LISTED = _build_detailed_report_sql(
    '"set" = 1 AND NOT is_system',
    "true",
    "lower(db) IN ('ledger_core', 'orders_eu', 'depot_fr', 'crm archive')",
)

SEARCH_DETAILED_EVERYWHERE = _build_detailed_report_sql("true", "true")

_POOLED_DATABASES_FILTER = (
    "lower(db) IN ('ledger_core', 'orders_eu', 'depot_fr', 'billing_bin')"
)

SEARCH_DETAILED_POOLED = f"""
WITH {DEAD_LOCK}, {searched(f"{ONLINE_USER_DB} AND {_POOLED_DATABASES_FILTER}")}, {DETAILED_HITS}
SELECT DISTINCT {FLAT_ENTITY}, {PARENTS}, 1::SMALLINT AS dead, 1::SMALLINT AS "lock", "set",
       count(*) FILTER (keyword = 'dead') OVER pool
       * count(*) FILTER (keyword = 'lock') OVER pool AS multiplicity
FROM (FROM hits UNION ALL FROM hits WHERE lower(db) = 'ledger_core')
WHERE "set" > 1 AND NOT is_system
WINDOW pool AS (PARTITION BY db, "set", lower(object_name), lower(coalesce(parent_object_name, '')))
QUALIFY multiplicity > 0"""

SEARCH_WITH_EXCLUSIONS = f"""
WITH {keywords("update", "lock", "dead", "timeout", "nolock")}, {searched()}, {OBJECTS}, {TEXT_HITS}
SELECT db, object_id, object_name, type, {flags("dead", "timeout")}
FROM text_hits JOIN named USING (db, object_id)
WHERE type <> 'S'
GROUP BY ALL
HAVING count(*) FILTER (keyword IN ('update', 'lock')) = 2
   AND bool_or(keyword IN ('dead', 'timeout')) AND NOT bool_or(keyword = 'nolock')"""

SEARCH_BY_PARENT = f"""
WITH {DEAD_LOCK}, {searched()}, {OBJECT_HITS},
given AS (
    SELECT db, object_id, keyword FROM text_hits
    UNION ALL SELECT db, object_id, keyword FROM name_hits
    UNION ALL SELECT db, object_id, keyword FROM column_hits),
received AS (
    SELECT o.db, coalesce(p.object_id, o.object_id) AS object_id, keyword
    FROM given JOIN objects o USING (db, object_id)
    LEFT JOIN objects p ON p.db = o.db AND p.object_id = nullif(o.parent_object_id, 0))
SELECT db, object_id, object_name, type,
       count(*) FILTER (keyword = 'dead') AS dead_hits,
       count(*) FILTER (keyword = 'lock') AS lock_hits
FROM received JOIN named USING (db, object_id)
WHERE type <> 'S'
GROUP BY ALL
HAVING dead_hits > 0 AND lock_hits > 0"""

# DuckDB's levenshtein counts bytes, so first replace each non-ASCII character with a single byte.
SEARCH_MISSPELLED_NAMES = f"""
WITH names AS (
    SELECT *, regexp_replace(lower(name), '[^[:ascii:]]', '?', 'g') AS plain
    FROM (SELECT db, object_id, 'object' AS kind, name FROM catalog_objects
          UNION SELECT db, object_id, 'column', name FROM catalog_columns)
    WHERE {USER_DB}),
starts AS (
    SELECT plain, unnest(range(1, length(plain) + 1)) AS start
    FROM (SELECT DISTINCT plain FROM names)),
distances AS (
    SELECT plain, min(levenshtein(substring(plain, start, width), 'deadlock'))::INT AS edits
    FROM starts, range(1, 13) AS widths(width)
    GROUP BY plain)
SELECT db, object_id, kind, name, edits FROM names JOIN distances USING (plain) WHERE edits <= 2"""

COLLATION_BLIND_SPOTS = f"""
WITH {keywords("dead", "lock", "Invoice", "depot")}, {searched()},
sources AS (
    SELECT db, object_id, 'text' AS source, lower(text) AS value FROM catalog_definitions
    UNION ALL SELECT db, object_id, 'name', name FROM catalog_objects
    UNION ALL SELECT db, object_id, 'columns', name FROM catalog_columns)
SELECT db, object_id, source, keyword,
       if(bool_or(contains(lower(value), lower(keyword))), 'case', 'accent') AS reason
FROM sources JOIN searched USING (db)
JOIN keywords ON contains(strip_accents(lower(value)), lower(keyword))
GROUP BY db, object_id, source, keyword
HAVING NOT bool_or({holds("value")})"""
