"""DuckDB SQL equivalents of the jobs in `indexes`, using full scans instead of indexes."""

from catalogsift.plans.change_log_sql import latest
from catalogsift.plans.common_sql import WATCH_KEYWORDS, holds, searched
from catalogsift.plans.searches_sql import SEARCH_DETAILED, SEARCH_DETAILED_BODIES

SUBSTRING_INDEX_SEARCH = f"""
WITH {WATCH_KEYWORDS}, {searched()}
SELECT db, object_id, keyword, count(DISTINCT seq) AS fragments, min(seq) AS first_seq
FROM catalog_definitions JOIN searched USING (db) JOIN keywords ON {holds("lower(text)")}
GROUP BY ALL"""

SUBSTRING_INDEX_REFRESH = f"""
WITH {WATCH_KEYWORDS}, {searched()}, {latest("object_changes")},
current AS (
    SELECT db, object_id, seq, text FROM catalog_definitions ANTI JOIN latest USING (db, object_id)
    UNION ALL
    SELECT db, object_id, (start // 4000 + 1)::INT, substr(text, start + 1, 4000)
    FROM latest, unnest(range(0, greatest(length(text), 1), 4000)) AS starts(start)
    WHERE action <> 'DROP')
SELECT db, object_id, keyword, count(DISTINCT seq) AS fragments, min(seq) AS first_seq
FROM current JOIN searched USING (db) JOIN keywords ON {holds("lower(text)")}
GROUP BY ALL"""

SEARCH_DETAILED_INDEXED = SEARCH_DETAILED_BODIES

SEARCH_DETAILED_BUCKETED = SEARCH_DETAILED

NAME_DICTIONARY_SEARCH = f"""
WITH {searched()},
names AS MATERIALIZED (
    SELECT DISTINCT lower(name) AS name, strip_accents(lower(name)) AS plain_name
    FROM (SELECT db, name FROM catalog_objects UNION SELECT db, name FROM catalog_columns)
    JOIN searched USING (db) WHERE name <> ''),
fragments AS MATERIALIZED (
    SELECT db, object_id, contains(collation_name, '_CI_AI') AS is_plain,
           if(is_plain, strip_accents(lower(text)), lower(text)) AS text
    FROM catalog_definitions JOIN searched USING (db)),
uses AS (
    SELECT DISTINCT name, db, object_id
    FROM fragments JOIN names ON contains(text, if(is_plain, plain_name, name))),
bearers AS (SELECT DISTINCT db, object_id, lower(name) AS own_name FROM catalog_objects)
SELECT name, count(object_id) AS objects, count(DISTINCT db) AS db_count,
       count(object_id) FILTER (own_name IS DISTINCT FROM name) AS other_objects
FROM names LEFT JOIN uses USING (name) LEFT JOIN bearers USING (db, object_id)
GROUP BY name"""
