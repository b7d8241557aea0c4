"""DuckDB reference queries for the jobs in `change_log`."""

from catalogsift.plans.common_sql import (
    DEAD_LOCK,
    TEXT_HITS,
    USER_DB,
    WATCH_KEYWORDS,
    flags,
    holds,
    keywords,
    searched,
    texts,
)

UTC_DATE = "make_timestamp(epoch_us(changed_at))::DATE"

CHANGE_HITS = f"""
changes AS (SELECT DISTINCT * FROM object_changes JOIN searched USING (db)),
change_hits AS (
    SELECT change_id, keyword FROM changes JOIN keywords ON {holds("lower(text)")}
    WHERE action <> 'DROP')"""


def latest(changes: str) -> str:
    """Build the ``latest`` CTE, which selects each object's most recent change in ``changes``."""
    return f"""
latest AS (
    FROM {changes}
    QUALIFY row_number() OVER (
        PARTITION BY db, object_id ORDER BY changed_at DESC, change_id DESC) = 1)"""


_NEW_HITS = """
new_hits AS (
    SELECT db, object_id, keyword FROM text_hits ANTI JOIN latest USING (db, object_id)
    UNION ALL SELECT db, object_id, keyword FROM latest JOIN change_hits USING (change_id))"""

_STATES = f"""{searched()}, {TEXT_HITS}, {CHANGE_HITS},
states AS (
    SELECT *, lag(held, 1, false) OVER timeline AS held_before,
           lead(changed_at) OVER timeline AS replaced_at
    FROM (SELECT db, object_id, keyword, changed_at, change_id,
                 (change_id, keyword) IN (SELECT (change_id, keyword) FROM change_hits) AS held
          FROM changes, keywords
          UNION ALL SELECT db, object_id, keyword, NULL, NULL, true FROM text_hits)
    WINDOW timeline AS (
        PARTITION BY db, object_id, keyword ORDER BY changed_at NULLS FIRST, change_id))"""

CATALOG_MERGE_CHANGES = f"""
WITH {latest("object_changes")},
sizes AS (
    SELECT db, object_id, count(*) AS fragments, sum(length(text)) AS chars
    FROM (SELECT DISTINCT * FROM catalog_definitions) GROUP BY ALL)
SELECT DISTINCT db, object_id, schema_id, parent_object_id, name, rtrim(type, ' ') AS type,
       type_desc, coalesce(fragments, 0) AS fragments, coalesce(chars, 0)::BIGINT AS chars,
       NULL::BIGINT AS change_id
FROM catalog_objects ANTI JOIN latest USING (db, object_id) LEFT JOIN sizes USING (db, object_id)
UNION ALL
SELECT db, object_id, schema_id, parent_object_id, name, rtrim(type, ' '), type_desc,
       greatest(ceil(length(text) / 4000), 1)::BIGINT, coalesce(length(text), 0), change_id
FROM latest WHERE action <> 'DROP'"""

HITS_REFRESH_FROM_CHANGES = f"""
WITH {WATCH_KEYWORDS}, {searched()}, {TEXT_HITS}, {CHANGE_HITS}, {latest("changes")}, {_NEW_HITS},
compared AS (
    SELECT db, object_id, keyword,
           CASE WHEN o.db IS NULL THEN 'added' WHEN n.db IS NULL THEN 'removed' ELSE 'kept' END
               AS status
    FROM text_hits o FULL JOIN new_hits n USING (db, object_id, keyword))
SELECT compared.*, change_id FROM compared LEFT JOIN latest USING (db, object_id)"""

SEARCH_AS_OF = f"""
WITH {DEAD_LOCK}, {searched()}, {TEXT_HITS}, {CHANGE_HITS},
{latest("changes WHERE changed_at <= TIMESTAMPTZ '2025-03-15 00:00:00+00'")}, {_NEW_HITS}
SELECT db, object_id, {flags("dead", "lock")}, change_id
FROM new_hits LEFT JOIN latest USING (db, object_id) GROUP BY ALL"""

KEYWORD_HISTORY = f"""
WITH {DEAD_LOCK}, {_STATES}
SELECT db, object_id, keyword, count(*) FILTER (held) OVER timeline::INT AS period_no,
       change_id AS from_change_id, changed_at AS valid_from,
       lead(change_id) OVER timeline AS to_change_id, lead(changed_at) OVER timeline AS valid_to
FROM states WHERE held <> held_before
WINDOW timeline AS (PARTITION BY db, object_id, keyword ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY held"""

KEYWORD_DAILY_TREND = f"""
WITH {keywords("dead", "lock", "nolock")}, {_STATES},
days AS (SELECT DISTINCT keyword, {UTC_DATE} AS change_date FROM object_changes, keywords),
dated AS (
    SELECT *, {UTC_DATE} AS first_day, make_timestamp(epoch_us(replaced_at))::DATE AS last_day
    FROM states)
SELECT keyword, change_date,
       count(*) FILTER (first_day = change_date AND held AND NOT held_before) AS gained,
       count(*) FILTER (first_day = change_date AND held_before AND NOT held) AS lost,
       count(*) FILTER (held AND coalesce(first_day <= change_date, true)
                        AND coalesce(last_day > change_date, true)) AS objects
FROM days LEFT JOIN dated USING (keyword) GROUP BY keyword, change_date"""

CHANGE_LINE_DIFFS = rf"""
WITH {texts()},
applied AS (
    SELECT DISTINCT change_id, db, object_id, changed_at, if(action = 'DROP', '', text) AS after
    FROM object_changes WHERE {USER_DB} AND (action = 'DROP' OR text IS NOT NULL)),
steps AS (
    SELECT applied.*, lag(change_id) OVER log AS previous_change_id,
           coalesce(lag(after) OVER log, text, '') AS before
    FROM applied LEFT JOIN texts USING (db, object_id)
    WINDOW log AS (PARTITION BY db, object_id ORDER BY changed_at, change_id)),
lines AS (
    SELECT change_id, unnest(string_split(before, chr(10))) AS line, false AS is_after FROM steps
    UNION ALL SELECT change_id, unnest(string_split(after, chr(10))), true FROM steps)
SELECT change_id, db, object_id, changed_at, previous_change_id,
       regexp_replace(line, '\r\z', '') AS line_text,
       count(*) FILTER (NOT is_after) AS times_before, count(*) FILTER (is_after) AS times_after
FROM lines JOIN steps USING (change_id) WHERE line NOT IN ('', chr(13))
GROUP BY ALL HAVING times_before <> times_after"""
