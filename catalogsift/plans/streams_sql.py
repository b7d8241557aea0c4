"""DuckDB reference queries for the results of the `streams` jobs once all input is processed."""

from catalogsift.plans.change_log_sql import CHANGE_HITS, UTC_DATE, latest
from catalogsift.plans.common_sql import (
    DEAD_LOCK,
    OBJECTS,
    TEXT_HITS,
    WATCH_KEYWORDS,
    flags,
    holds,
    keywords,
    searched,
)
from catalogsift.plans.saved_sql import (
    SAVED_SEARCHES_RUN_DETAILED,
    SAVED_SEARCHES_RUN_FLAT,
    SAVED_SEARCHES_VALIDATE,
)

STREAM_DEFINITION_SEARCH = f"""
WITH {DEAD_LOCK}, {searched()}, {OBJECTS}, {TEXT_HITS}
SELECT db, object_id, object_name, type
FROM text_hits JOIN named USING (db, object_id)
WHERE type <> 'S' GROUP BY ALL HAVING count(*) = 2"""

STREAM_CHANGE_ALERTS = f"""
WITH {WATCH_KEYWORDS}, {searched()}
SELECT DISTINCT change_id, keyword, db, object_id, changed_at, {holds("name")} AS in_name,
       coalesce({holds("lower(text)")}, false) AS in_text
FROM object_changes JOIN searched USING (db), keywords
WHERE action <> 'DROP' AND (in_name OR in_text)"""

STREAM_CURRENT_MATCHES = f"""
WITH {DEAD_LOCK}, {searched()}, {CHANGE_HITS}, {latest("changes")}
SELECT db, object_id, name, change_id, changed_at, {flags("dead", "lock")}
FROM latest JOIN change_hits USING (change_id) GROUP BY ALL"""

STREAM_DAILY_KEYWORD_COUNTS = f"""
WITH {keywords("dead", "lock", "nolock")}, {searched()}, {CHANGE_HITS}
SELECT {UTC_DATE} AS change_date, db, keyword,
       count(*) FILTER (epoch(received_at) - epoch(changed_at) <= 86400) AS on_time,
       count(*) FILTER (epoch(received_at) - epoch(changed_at) > 86400) AS late
FROM changes JOIN change_hits USING (change_id) GROUP BY ALL"""

STREAM_SAVED_SEARCHES = f"""
SELECT search_id, if(problem IS NULL, 'answered', 'rejected') AS status,
       if(problem IS NULL, count(db), NULL) AS result_rows,
       if(problem IS NULL, count(DISTINCT db), NULL) AS db_count
FROM ({SAVED_SEARCHES_VALIDATE})
LEFT JOIN (SELECT search_id, db FROM ({SAVED_SEARCHES_RUN_FLAT})
           UNION ALL SELECT search_id, db FROM ({SAVED_SEARCHES_RUN_DETAILED})) USING (search_id)
GROUP BY search_id, problem"""
