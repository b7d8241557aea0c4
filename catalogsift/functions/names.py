"""Naming and ordering of catalog entities and flag columns in reports."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default, primary-key and unique constraints, which a name search shows without a schema.
UNQUALIFIED_TYPES = ("D", "PK", "UQ")


def qualify_name(prefix: Column | str, name: Column | str) -> Column:
    """Return ``prefix.name``, or null if either part is null."""
    return F.concat(prefix, F.lit("."), name)


def display_name(
    object_type: Column, bare_name: Column, qualified_name: Column
) -> Column:
    """Return the name to display for a match on an object's own name."""
    return F.when(object_type.isin(*UNQUALIFIED_TYPES), bare_name).otherwise(
        qualified_name
    )


def type_priority(object_type: Column, priority_types: Sequence[str]) -> Column:
    """Return the type's 1-based position in ``priority_types``; unlisted types tie for last."""
    position = F.array_position(F.lit(list(priority_types)), object_type).cast("int")
    return F.when(position > 0, position).otherwise(len(priority_types) + 1)


def parse_list_items(database_list: Column) -> Column:
    """Split a comma-separated list, removing single quotes, brackets and surrounding spaces."""
    return F.transform(
        F.split(F.translate(database_list, "'[]", ""), ","), lambda v: F.trim(v)
    )


def flag(is_match: Column) -> Column:
    """Return a keyword flag: 1 for a match and null (never 0) otherwise."""
    return F.when(is_match, F.lit(1).cast("smallint"))


def flag_names(keywords: Iterable[str], reserved: Iterable[str]) -> list[str]:
    """Return a column name per keyword, prepending ``kw_`` until the name is unique."""
    used_names = {name.lower() for name in reserved}
    names = []
    for name in keywords:
        while name.lower() in used_names:
            name = f"kw_{name}"
        used_names.add(name.lower())
        names.append(name)
    return names


def flag_columns(
    matches: Column, keywords: Sequence[str], reserved: Iterable[str]
) -> list[Column]:
    """Build one named flag column per keyword from each row's array of matched keywords."""
    return [
        flag(F.array_contains(matches, keyword)).alias(name)
        for keyword, name in zip(keywords, flag_names(keywords, reserved))
    ]
