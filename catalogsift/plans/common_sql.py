"""Shared CTEs and expressions for the jobs' DuckDB reference queries.

The queries favour readability over performance, and read each table as a view of the same name.
"""

USER_DB = "lower(db) NOT IN ('master', 'model', 'msdb', 'tempdb', 'ssisdb')"
FLAT_USER_DB = "lower(db) NOT IN ('master', 'model', 'msdb', 'tempdb')"
ONLINE_USER_DB = f"{USER_DB} AND collation_name IS NOT NULL"

FLAT_ENTITY = "db, object_name, type, type_desc"
PARENTS = "parent_object_name, parent_type, parent_type_desc"

WATCH_KEYWORDS = "keywords AS (SELECT keyword FROM watch_keywords)"


def keywords(*words: str) -> str:
    """Build the ``keywords`` CTE from literals."""
    return f"keywords AS (SELECT unnest({list(words)}) AS keyword)"


DEAD_LOCK = keywords("dead", "lock")


def searched(condition: str = ONLINE_USER_DB) -> str:
    """Build the ``searched`` CTE, which selects the catalogued databases matching ``condition``."""
    return f"searched AS (SELECT * FROM catalog_databases WHERE {condition})"


def holds(expr: str) -> str:
    """Build a predicate testing whether ``expr`` contains ``keyword`` under ``collation_name``."""
    return f"""CASE
        WHEN contains(collation_name, '_CI_AI')
            THEN strip_accents(lower({expr})) LIKE '%' || strip_accents(lower(keyword)) || '%'
        WHEN coalesce(contains(collation_name, '_CI'), true)
            THEN lower({expr}) LIKE '%' || lower(keyword) || '%'
        ELSE {expr} LIKE '%' || keyword || '%' END"""


def flags(*words: str) -> str:
    """Build aggregate expressions that pivot hits into one flag column per keyword."""
    return ", ".join(
        f"max(CASE WHEN keyword = '{word}' THEN 1 END)::SMALLINT AS \"{word}\""
        for word in words
    )


OBJECTS = """
objects AS (
    SELECT DISTINCT o.db, o.object_id, o.parent_object_id, o.name, rtrim(o.type, ' ') AS type,
           o.type_desc, s.name || '.' || o.name AS object_name
    FROM catalog_objects o LEFT JOIN catalog_schemas s USING (db, schema_id)),
named AS (
    SELECT o.*, p.object_name AS parent_object_name, p.type AS parent_type,
           p.type_desc AS parent_type_desc
    FROM objects o
    LEFT JOIN objects p ON p.db = o.db AND p.object_id = nullif(o.parent_object_id, 0)
    WHERE o.object_name IS NOT NULL)"""

TEXT_HITS = f"""
text_hits AS (
    SELECT db, object_id, keyword, count(DISTINCT seq) AS fragments
    FROM catalog_definitions JOIN searched USING (db) JOIN keywords ON {holds("lower(text)")}
    GROUP BY ALL)"""

NAME_HITS = f"""
name_hits AS (
    SELECT DISTINCT db, object_id, keyword
    FROM catalog_objects JOIN searched USING (db) JOIN keywords ON {holds("name")})"""

COLUMN_HITS = f"""
column_hits AS (
    SELECT DISTINCT db, object_id, name AS column_name, keyword
    FROM catalog_columns JOIN searched USING (db) JOIN keywords ON {holds("name")})"""

BROKERS = """
brokers AS (
    SELECT db, name, 'SB_MESSAGE_TYPE' AS type_desc FROM broker_message_types
    UNION ALL SELECT db, name, 'SB_CONTRACT' FROM broker_contracts
    UNION ALL SELECT db, name, 'SB_SERVICE' FROM broker_services)"""

BROKER_HITS = f"""{BROKERS},
broker_hits AS (
    SELECT db, name, type_desc, keyword
    FROM brokers JOIN searched USING (db) JOIN keywords ON {holds("name")})"""

OBJECT_HITS = f"{OBJECTS}, {TEXT_HITS}, {NAME_HITS}, {COLUMN_HITS}"

FLAT_HITS = f"""{OBJECT_HITS},
column_paths AS (
    SELECT db, object_name || '.' || column_name AS object_name, type,
           type_desc || ' / COLUMN' AS type_desc, keyword
    FROM column_hits JOIN named USING (db, object_id)),
hits AS (
    SELECT {FLAT_ENTITY}, 1::TINYINT AS "set", keyword
    FROM text_hits JOIN named USING (db, object_id)
    UNION
    SELECT {FLAT_ENTITY}, 2::TINYINT, keyword FROM name_hits JOIN named USING (db, object_id)
    UNION
    SELECT {FLAT_ENTITY}, 2::TINYINT, keyword FROM column_paths)"""

DETAILED_HITS = f"""{OBJECT_HITS}, {BROKER_HITS},
hits AS (
    SELECT {FLAT_ENTITY}, {PARENTS}, 1::TINYINT AS "set", keyword, type = 'S' AS is_system
    FROM text_hits JOIN named USING (db, object_id)
    UNION
    SELECT db, CASE WHEN type IN ('D', 'PK', 'UQ') THEN name ELSE object_name END, type, type_desc,
           {PARENTS}, 2::TINYINT, keyword, type = 'S'
    FROM name_hits JOIN named USING (db, object_id)
    UNION
    SELECT db, column_name, 'C', 'COLUMN', object_name, type, type_desc, 3::TINYINT, keyword,
           type = 'S'
    FROM column_hits JOIN named USING (db, object_id)
    UNION
    SELECT db, name, 'SB', type_desc, NULL, NULL, NULL, 4::TINYINT, keyword, false
    FROM broker_hits)"""


def texts(condition: str = USER_DB) -> str:
    """Build the ``texts`` CTE: each object's full text in the databases matching ``condition``."""
    return f"""
texts AS (
    SELECT db, object_id, string_agg(text, '' ORDER BY seq) AS text
    FROM (SELECT DISTINCT * FROM catalog_definitions WHERE text IS NOT NULL AND {condition})
    GROUP BY db, object_id)"""
