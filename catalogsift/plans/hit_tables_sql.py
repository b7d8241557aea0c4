"""DuckDB reference queries for the jobs in `hit_tables`."""

from catalogsift.plans.common_sql import (
    DETAILED_HITS,
    FLAT_ENTITY,
    FLAT_HITS,
    FLAT_USER_DB,
    TEXT_HITS,
    WATCH_KEYWORDS,
    flags,
    keywords,
    searched,
)

_STORED = ("dead", "key_word", "lock")

FLAT_HITS_STORE = f"""
WITH {keywords(*_STORED)}, {searched(FLAT_USER_DB)}, {FLAT_HITS}
SELECT {FLAT_ENTITY}, keyword FROM hits"""

DETAILED_HITS_STORE = f"""
WITH {keywords(*_STORED)}, {searched()}, {DETAILED_HITS}
SELECT * EXCLUDE (is_system) FROM hits WHERE NOT is_system"""

HITS_APPEND_KEYWORD = f"""
WITH {keywords(*_STORED)}, {searched()}, {TEXT_HITS}
SELECT db, object_id, {flags(*_STORED)}, count(*)::INT AS score FROM text_hits GROUP BY ALL"""

HITS_REPLACE_DATABASES = f"""
WITH {WATCH_KEYWORDS}, {searched()}, {TEXT_HITS}
SELECT db, object_id, keyword FROM text_hits"""

SEARCH_RESUME_AFTER_STOP = f"""
WITH {WATCH_KEYWORDS}, {searched()}, {TEXT_HITS}
SELECT db, keyword, count(*) AS hits, count(*) AS objects FROM text_hits GROUP BY ALL"""
