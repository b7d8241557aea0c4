"""DuckDB reference queries for the jobs in `snapshots`."""

from catalogsift.plans.common_sql import OBJECTS, USER_DB

SNAPSHOT_FOLDERS_LOAD = """
SELECT table_name, db, count(*) AS row_count, count(*) - count(value) AS null_values,
       coalesce(sum(length(value)), 0)::BIGINT AS chars
FROM (SELECT 'catalog_definitions' AS table_name, db, text AS value FROM catalog_definitions
      UNION ALL SELECT 'catalog_schemas', db, name FROM catalog_schemas
      UNION ALL SELECT 'catalog_objects', db, name FROM catalog_objects
      UNION ALL SELECT 'catalog_columns', db, name FROM catalog_columns
      UNION ALL SELECT 'broker_message_types', db, name FROM broker_message_types
      UNION ALL SELECT 'broker_contracts', db, name FROM broker_contracts
      UNION ALL SELECT 'broker_services', db, name FROM broker_services)
GROUP BY ALL"""

SNAPSHOT_VALIDATE = """
WITH distinct_rows AS (
    SELECT 'catalog_objects' AS table_name, *, count(*) AS copies FROM catalog_objects GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'catalog_definitions' AS table_name, *, count(*) AS copies
    FROM catalog_definitions GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'catalog_columns' AS table_name, *, count(*) AS copies
    FROM catalog_columns GROUP BY ALL),
problems AS (
    SELECT *, 'repeated' AS problem, copies - 1 AS weight FROM distinct_rows WHERE copies > 1
    UNION ALL
    SELECT r.*, 'unknown_database', 1 FROM distinct_rows r ANTI JOIN catalog_databases USING (db)
    UNION ALL
    SELECT r.*, 'no_schema', 1 FROM distinct_rows r ANTI JOIN catalog_schemas USING (db, schema_id)
    WHERE table_name = 'catalog_objects'
    UNION ALL
    SELECT r.*, 'no_parent', 1 FROM distinct_rows r
    ANTI JOIN catalog_objects p ON p.db = r.db AND p.object_id = r.parent_object_id
    WHERE r.parent_object_id <> 0
    UNION ALL
    SELECT r.*, 'no_object', 1 FROM distinct_rows r ANTI JOIN catalog_objects USING (db, object_id))
SELECT table_name, db, object_id, problem, sum(weight)::BIGINT AS row_count
FROM problems GROUP BY ALL"""

SEARCH_COVERAGE = f"""
WITH {OBJECTS}
SELECT db,
       CASE WHEN db NOT IN (SELECT db FROM catalog_databases) THEN 'uncatalogued'
            WHEN NOT ({USER_DB}) THEN 'system'
            WHEN collation_name IS NULL THEN 'offline'
            ELSE 'searched' END AS status,
       count(DISTINCT object_id) AS objects,
       count(DISTINCT object_id) FILTER (object_name IS NULL) AS without_schema,
       count(DISTINCT object_id) FILTER (type = 'S') AS system_tables,
       count(DISTINCT object_id) FILTER (text IS NOT NULL) AS with_text,
       count(DISTINCT object_id) FILTER (seq IS NOT NULL AND text IS NULL) AS encrypted
FROM (FROM catalog_databases FULL JOIN objects USING (db))
LEFT JOIN catalog_definitions USING (db, object_id)
GROUP BY db, collation_name"""
