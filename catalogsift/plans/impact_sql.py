"""DuckDB SQL equivalents of the jobs in `impact`."""

from catalogsift.plans.change_log_sql import latest
from catalogsift.plans.common_sql import OBJECTS, USER_DB, texts

_TOKEN = (
    r"unnest(regexp_extract_all(translate(lower(text), '[]', ''), '[\pL\p{Nd}_.]+'))"
)

_TOKENS = f"""{texts("true")}, {OBJECTS},
tokens AS (SELECT db, object_id, {_TOKEN} AS token FROM texts)"""

_REFERENCES = f"""{_TOKENS},
mentions AS MATERIALIZED (
    SELECT t.db, t.object_id AS from_id, n.object_id AS to_id, count(*) AS mentions
    FROM (FROM tokens SEMI JOIN objects USING (db, object_id) WHERE {USER_DB}) t
    JOIN named n ON n.db = t.db AND lower(n.object_name) = t.token AND n.object_id <> t.object_id
    GROUP BY ALL),
linked AS (SELECT db, from_id AS object_id FROM mentions UNION SELECT db, to_id FROM mentions),
seeds AS (
    SELECT db, object_id FROM objects
    WHERE {USER_DB} AND regexp_matches(lower(name), 'dead|lock'))"""

_TRANSITIVE_CLOSURE = f"""{_REFERENCES},
chains AS (
    SELECT db, from_id, to_id FROM mentions
    UNION
    SELECT c.db, c.from_id, m.to_id FROM chains c JOIN mentions m ON m.db = c.db
        AND m.from_id = c.to_id)"""

OBJECT_REFERENCES = f"WITH {_REFERENCES} FROM mentions"

UNREFERENCED_OBJECTS = f"""
WITH {_TOKENS}
SELECT db, object_id, object_name, type
FROM named n
WHERE {USER_DB} AND type IN ('U', 'V', 'P', 'FN', 'IF', 'TF')
  AND NOT EXISTS (FROM tokens t
                  WHERE t.db = n.db AND t.object_id <> n.object_id AND token = lower(n.name))
  AND NOT EXISTS (FROM tokens t
                  WHERE t.db = n.db AND t.object_id <> n.object_id AND token = lower(n.object_name))
  AND NOT EXISTS (FROM tokens t
                  WHERE (t.db <> n.db OR t.object_id <> n.object_id)
                    AND token = lower(n.db || '.' || n.object_name))"""

UNRESOLVED_REFERENCES = rf"""
WITH {_TOKENS}
SELECT db, object_id, token AS missing_name, count(*) AS mentions
FROM tokens t
WHERE {USER_DB} AND regexp_full_match(token, '[^.]*\.[^.]+')
  AND EXISTS (FROM catalog_schemas s
              WHERE s.db = t.db AND lower(s.name) = split_part(token, '.', 1))
  AND NOT EXISTS (FROM named n WHERE n.db = t.db AND lower(n.object_name) = token)
GROUP BY ALL"""

REFERENCES_BROKEN_BY_CHANGES = f"""
WITH {texts()}, {OBJECTS}, {latest(f"object_changes WHERE {USER_DB}")},
live AS (FROM latest WHERE action <> 'DROP'),
names_now AS (
    SELECT db, lower(object_name) AS token FROM named ANTI JOIN latest USING (db, object_id)
    UNION
    SELECT db, lower(s.name || '.' || live.name)
    FROM live JOIN catalog_schemas s USING (db, schema_id)),
gone AS (
    SELECT db, lower(object_name) AS token, change_id,
           if(action = 'DROP', 'dropped', 'renamed') AS fate
    FROM named JOIN latest USING (db, object_id)
    QUALIFY row_number() OVER (
        PARTITION BY db, lower(object_name) ORDER BY changed_at DESC, change_id DESC) = 1),
tokens_now AS (
    SELECT db, object_id, {_TOKEN} AS token
    FROM (FROM texts ANTI JOIN latest USING (db, object_id)
          UNION ALL SELECT db, object_id, text FROM live))
SELECT db, object_id, token AS missing_name, count(*) AS mentions, fate, change_id
FROM tokens_now JOIN gone USING (db, token) ANTI JOIN names_now USING (db, token)
GROUP BY ALL"""

CROSS_DATABASE_REFERENCES = rf"""
WITH {_TOKENS}
SELECT db, split_part(token, '.', 1) AS target_db, count(DISTINCT object_id) AS objects,
       count(DISTINCT token) AS targets, count(*) AS mentions
FROM tokens
WHERE {USER_DB} AND regexp_full_match(token, '[^.]+\.[^.]+\.[^.]+') AND target_db <> lower(db)
  AND target_db IN (SELECT lower(db) FROM catalog_databases)
GROUP BY ALL"""

COLUMN_IMPACT = f"""
WITH {_REFERENCES},
words AS (SELECT db, object_id, unnest(string_split(token, '.')) AS word FROM tokens)
SELECT c.db, c.object_id AS owner_id, c.name AS column_name, m.from_id, count(*) AS uses
FROM (SELECT DISTINCT * FROM catalog_columns WHERE regexp_matches(lower(name), 'dead|lock')) c
JOIN mentions m ON m.db = c.db AND m.to_id = c.object_id
JOIN words w ON w.db = c.db AND w.object_id = m.from_id AND w.word = lower(c.name)
GROUP BY ALL"""

IMPACT_CLOSURE = f"""
WITH RECURSIVE {_REFERENCES},
reached(db, object_id, hops, seed_id) USING KEY (db, object_id) AS (
    SELECT db, object_id, 0, object_id FROM seeds
    UNION
    SELECT m.db, m.from_id, min(r.hops) + 1, min(r.seed_id)
    FROM reached r JOIN mentions m ON m.db = r.db AND m.to_id = r.object_id
    ANTI JOIN recurring.reached seen ON seen.db = m.db AND seen.object_id = m.from_id
    GROUP BY m.db, m.from_id)
FROM reached"""

REFERENCE_GROUPS = f"""
WITH RECURSIVE {_REFERENCES},
ties AS (SELECT db, from_id, to_id FROM mentions UNION SELECT db, to_id, from_id FROM mentions),
lower_ids AS (
    SELECT db, object_id, object_id AS other_id FROM linked
    UNION
    SELECT t.db, t.to_id, l.other_id
    FROM lower_ids l JOIN ties t ON t.db = l.db AND t.from_id = l.object_id
    WHERE l.other_id < t.to_id)
SELECT db, object_id, min(other_id) AS group_id,
       count(*) OVER (PARTITION BY db, min(other_id)) AS group_size
FROM lower_ids GROUP BY db, object_id"""

REFERENCE_CYCLES = f"""
WITH RECURSIVE {_TRANSITIVE_CLOSURE}
SELECT a.db, a.from_id AS object_id, min(a.to_id) AS ring_id, count(*) AS ring_size
FROM chains a JOIN chains b ON b.db = a.db AND b.from_id = a.to_id AND b.to_id = a.from_id
GROUP BY ALL"""

REDEPLOY_ORDER = f"""
WITH RECURSIVE {_TRANSITIVE_CLOSURE},
blocked AS (
    SELECT db, from_id FROM chains
    SEMI JOIN (SELECT db, to_id FROM chains WHERE from_id = to_id) USING (db, to_id)),
free AS (FROM mentions ANTI JOIN blocked USING (db, from_id)),
depths AS (
    SELECT db, object_id, 0 AS depth FROM linked l
    WHERE NOT EXISTS (FROM mentions m WHERE m.db = l.db AND m.from_id = l.object_id)
    UNION
    SELECT f.db, f.from_id, depth + 1
    FROM depths d JOIN free f ON f.db = d.db AND f.to_id = d.object_id)
SELECT db, object_id,
       (SELECT max(depth) FROM depths d WHERE d.db = l.db AND d.object_id = l.object_id) AS wave,
       (SELECT count(*) FROM mentions m WHERE m.db = l.db AND m.from_id = l.object_id) AS needs
FROM linked l"""

HIT_IMPORTANCE = f"""
WITH RECURSIVE {_REFERENCES},
shares AS (
    SELECT db, from_id, to_id, 1 / count(*) OVER (PARTITION BY db, from_id) AS share FROM mentions
    UNION ALL SELECT db, object_id, object_id, 0 FROM linked),
ranks AS (
    SELECT db, object_id, 1::DOUBLE AS importance, 0 AS step FROM linked
    UNION ALL
    SELECT s.db, s.to_id, 0.15 + 0.85 * sum(importance * share), step + 1
    FROM ranks r JOIN shares s ON s.db = r.db AND s.from_id = r.object_id
    WHERE step < 20 GROUP BY s.db, s.to_id, step)
SELECT db, object_id, coalesce(importance, 0.15) AS importance,
       (SELECT count(*) FROM mentions m WHERE m.db = s.db AND m.to_id = s.object_id) AS mentioned_by
FROM seeds s LEFT JOIN (FROM ranks WHERE step = 20) USING (db, object_id)"""

_TABLE_USES = rf"""{texts()}, {OBJECTS},
code AS (
    SELECT db, object_id, regexp_extract_all(translate(lower(regexp_replace(
        text, '(?s)--[^\n]*|/\*.*?(\*/|\z)|''[^'']*''?', ' ', 'g')), '[]', ''),
        '[\pL\p{{Nd}}_.]+') AS tokens
    FROM texts),
placed AS (
    SELECT db, object_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS n FROM code),
preceded AS (
    SELECT *, lag(token) OVER text AS one, lag(token, 2) OVER text || ' ' || one AS two
    FROM placed WINDOW text AS (PARTITION BY db, object_id ORDER BY n)),
uses AS (
    SELECT p.db, p.object_id AS from_id, n.object_id AS table_id, p.n AS place, CASE
        WHEN one = 'insert' OR two = 'insert into' THEN 'i'
        WHEN one = 'update' THEN 'u'
        WHEN one = 'delete' OR two IN ('delete from', 'truncate table') THEN 'd'
        WHEN one = 'merge' OR two = 'merge into' THEN 'm'
        WHEN one IN ('from', 'join', 'using') THEN 'r' ELSE 'o' END AS kind
    FROM preceded p JOIN named n ON n.db = p.db AND lower(n.object_name) = token
    WHERE n.object_id <> p.object_id AND n.type IN ('U', 'V'))"""

TABLE_ACCESS_MATRIX = f"""
WITH {_TABLE_USES}
SELECT db, from_id, table_id,
       count(*) FILTER (kind = 'i') AS inserts, count(*) FILTER (kind = 'u') AS updates,
       count(*) FILTER (kind = 'd') AS deletes, count(*) FILTER (kind = 'm') AS merges,
       count(*) FILTER (kind = 'r') AS reads, count(*) FILTER (kind = 'o') AS others
FROM uses GROUP BY ALL"""

WRITE_ORDER_CONFLICTS = f"""
WITH {_TABLE_USES},
writes AS (
    SELECT db, from_id, table_id, min(place) AS place
    FROM uses WHERE kind IN ('i', 'u', 'd', 'm') GROUP BY ALL),
orders AS (
    SELECT db, from_id, a.table_id AS first_id, b.table_id AS second_id
    FROM writes a JOIN writes b USING (db, from_id) WHERE a.place < b.place)
SELECT o.db, o.from_id, o.first_id, o.second_id, count(*) AS opposed, min(r.from_id) AS opposed_id
FROM orders o JOIN orders r ON r.db = o.db AND r.first_id = o.second_id AND r.second_id = o.first_id
GROUP BY ALL"""
