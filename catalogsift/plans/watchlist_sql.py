"""DuckDB reference queries for the jobs in `watchlist`."""

from catalogsift.plans.common_sql import (
    BROKER_HITS,
    OBJECT_HITS,
    WATCH_KEYWORDS,
    searched,
)

_HITS_CTE = f"WITH {WATCH_KEYWORDS}, {searched()}, {OBJECT_HITS}, {BROKER_HITS}"

WATCHLIST_DEFINITION_HITS = f"""{_HITS_CTE}
SELECT db, object_id, keyword, object_name, type, fragments
FROM text_hits JOIN named USING (db, object_id) WHERE type <> 'S'"""

WATCHLIST_OBJECT_NAME_HITS = f"""{_HITS_CTE}
SELECT db, object_id, keyword, if(type IN ('D', 'PK', 'UQ'), name, object_name) AS object_name,
       type, parent_object_name, parent_type
FROM name_hits JOIN named USING (db, object_id) WHERE type <> 'S'"""

WATCHLIST_COLUMN_HITS = f"""{_HITS_CTE}
SELECT db, object_id, column_name, keyword, object_name AS parent_object_name, type AS parent_type,
       object_name || '.' || column_name AS column_path
FROM column_hits JOIN named USING (db, object_id) WHERE type <> 'S'"""

WATCHLIST_BROKER_HITS = f"""{_HITS_CTE}
SELECT db, name AS object_name, 'SB' AS type, type_desc, 4::TINYINT AS "set", keyword
FROM broker_hits"""

# Handles name collisions with the two fixed columns, but not collisions between keywords.
WATCHLIST_MATRIX = f"""{_HITS_CTE}
SELECT db, object_id,
       list(if(lower(keyword) IN ('db', 'object_id'), 'kw_', '') || keyword
            ORDER BY lower(keyword), keyword) AS flagged,
       count(*)::INT AS score
FROM text_hits GROUP BY ALL"""

WATCHLIST_KEYWORD_TOTALS = f"""{_HITS_CTE},
places AS (
    SELECT db, keyword, place
    FROM (SELECT db, object_id, keyword, 'text' AS place FROM text_hits
          UNION ALL SELECT db, object_id, keyword, 'name' FROM name_hits
          UNION ALL SELECT db, object_id, keyword, 'column' FROM column_hits)
    JOIN named USING (db, object_id) WHERE type <> 'S'
    UNION ALL SELECT db, keyword, 'broker' FROM broker_hits)
SELECT keyword,
       count(*) FILTER (place = 'text') AS in_text,
       count(*) FILTER (place = 'name') AS in_names,
       count(*) FILTER (place = 'column') AS in_columns,
       count(*) FILTER (place = 'broker') AS in_broker,
       count(DISTINCT db) AS db_count
FROM keywords LEFT JOIN places USING (keyword) GROUP BY keyword"""

HIT_COUNTS_ROLLUP = f"""{_HITS_CTE}
SELECT (3 - bit_count(grouping(keyword, db, type)))::INT AS depth, keyword, db, type,
       count(*) AS hits, count(DISTINCT (db, object_id)) AS objects
FROM text_hits JOIN objects USING (db, object_id)
GROUP BY ROLLUP (keyword, db, type) HAVING count(*) > 0"""

KEYWORD_PAIRS = f"""{_HITS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY keyword) AS holders FROM text_hits)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS with_both,
       a.holders + b.holders - count(*) AS with_either, with_both / with_either AS overlap
FROM sized a JOIN sized b USING (db, object_id)
WHERE a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.holders, b.holders"""

WATCHLIST_REDUNDANT_KEYWORDS = f"""{_HITS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY keyword) AS holders FROM text_hits),
covering AS (
    SELECT a.keyword, a.holders, b.keyword AS other
    FROM sized a JOIN text_hits b USING (db, object_id)
    WHERE a.keyword <> b.keyword
    GROUP BY ALL HAVING count(*) = a.holders)
SELECT keyword, holders AS objects, list(other ORDER BY other) AS covered_by
FROM covering GROUP BY ALL"""
