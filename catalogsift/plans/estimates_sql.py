"""DuckDB reference queries for the exact values that the jobs in `estimates` approximate."""

from catalogsift.plans.common_sql import (
    COLUMN_HITS,
    TEXT_HITS,
    USER_DB,
    WATCH_KEYWORDS,
    searched,
)

EXACT_KEYWORD_REACH = f"""
WITH {WATCH_KEYWORDS}, {searched()}, {COLUMN_HITS}
SELECT keyword, count(DISTINCT lower(column_name)) AS distinct_names,
       count(DISTINCT (db, object_id)) FILTER (db IS NOT NULL) AS owners
FROM keywords LEFT JOIN column_hits USING (keyword) GROUP BY keyword"""

EXACT_WORD_COUNTS = rf"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(lower(text), '[\pL\p{{Nd}}_]+')) AS word
      FROM (SELECT DISTINCT * FROM catalog_definitions WHERE {USER_DB}))
GROUP BY word"""

EXACT_HIT_SHARES = f"""
WITH {WATCH_KEYWORDS}, {searched()}, {TEXT_HITS}
SELECT keyword, coalesce(sum(fragments), 0) / (
    SELECT count(DISTINCT (db, object_id, seq))
    FROM catalog_definitions JOIN searched USING (db) WHERE text IS NOT NULL) AS share
FROM keywords LEFT JOIN text_hits USING (keyword) GROUP BY keyword"""
