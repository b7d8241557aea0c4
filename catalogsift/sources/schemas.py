"""Declared schemas of the input tables."""

from pyspark.sql.types import StructType

_OBJECT_SCHEMA = (
    "db string, object_id bigint, schema_id bigint, parent_object_id bigint, "
    "name string, type string, type_desc string"
)
_BROKER_ENTITY_SCHEMA = "db string, name string"

SCHEMAS = {
    "catalog_databases": "db string, collation_name string",
    "catalog_schemas": "db string, schema_id bigint, name string",
    "catalog_objects": _OBJECT_SCHEMA,
    "catalog_definitions": "db string, object_id bigint, seq int, text string",
    "catalog_columns": "db string, object_id bigint, name string",
    "broker_message_types": _BROKER_ENTITY_SCHEMA,
    "broker_contracts": _BROKER_ENTITY_SCHEMA,
    "broker_services": _BROKER_ENTITY_SCHEMA,
    "watch_keywords": "keyword string",
    "saved_searches": (
        "search_id bigint, profile string, keywords array<string>, match_rule string, "
        "scope string, include_system boolean, db_list string"
    ),
    "object_changes": (
        f"change_id bigint, {_OBJECT_SCHEMA}, action string, text string, "
        "changed_at timestamp, received_at timestamp"
    ),
    "hit_reviews": (
        "review_id bigint, db string, object_id bigint, keyword string, relevant boolean"
    ),
}

# IDs are only unique within a database, so every key starts with the db column.
OBJECT_KEY = ["db", "object_id"]
FRAGMENT_KEY = [*OBJECT_KEY, "seq"]
NO_PARENT = 0


def check_schema(table: str, actual: StructType) -> None:
    """Raise ``ValueError`` if a declared column is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {expected}"
        for field in StructType.fromDDL(SCHEMAS[table])
        if actual_types.get(field.name) != (expected := field.dataType.simpleString())
    ]
    if mismatches:
        raise ValueError(f"{table}: {'; '.join(mismatches)}")
