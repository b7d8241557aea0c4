"""DuckDB reference queries for the jobs in `branches`."""

from catalogsift.plans.common_sql import (
    BROKERS,
    DEAD_LOCK,
    DETAILED_HITS,
    FLAT_ENTITY,
    FLAT_HITS,
    FLAT_USER_DB,
    OBJECTS,
    PARENTS,
    TEXT_HITS,
    searched,
)

_HITS_IN_SET = f"""
WITH {DEAD_LOCK}, {searched()}, {DETAILED_HITS}
SELECT * EXCLUDE (is_system) FROM hits WHERE NOT is_system AND "set" ="""

SEARCH_DEFINITIONS = f"{_HITS_IN_SET} 1"

SEARCH_OBJECT_NAMES = f"{_HITS_IN_SET} 2"

SEARCH_COLUMNS = f"{_HITS_IN_SET} 3"

SEARCH_BROKER = f"{_HITS_IN_SET} 4"

SEARCH_COLUMN_PATHS = f"""
WITH {DEAD_LOCK}, {searched(FLAT_USER_DB)}, {FLAT_HITS}
SELECT DISTINCT {FLAT_ENTITY}, keyword FROM column_paths"""

DISTINCT_MATCHES = f"""
WITH {DEAD_LOCK}, {searched()}, {TEXT_HITS} SELECT db, object_id, keyword FROM text_hits"""

LIST_OBJECTS = f"""
WITH {OBJECTS} SELECT db, object_id, object_name, type, type_desc, {PARENTS} FROM named"""

LIST_COLUMNS = f"""
WITH {OBJECTS}
SELECT DISTINCT db, object_id, c.name AS column_name, object_name, type
FROM catalog_columns c JOIN named USING (db, object_id)"""

LIST_BROKER_ENTITIES = f"WITH {BROKERS} FROM brokers"
