"""Per-database collation rules.

A Spark collation is part of a column's type and cannot vary by row, but each database has its own.
Each collation name is therefore mapped to one of three rules, and both values and keywords are
folded by that rule before an exact comparison.
"""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT, IGNORE_CASE, IGNORE_ACCENTS = RULES = (0, 1, 2)


def collation_rule(collation_name: Column) -> Column:
    """Map a collation name to its rule, treating null as case-insensitive."""
    return (
        F.when(collation_name.contains("_CI_AI"), IGNORE_ACCENTS)
        .when(collation_name.isNull() | collation_name.contains("_CI"), IGNORE_CASE)
        .otherwise(EXACT)
    )


def is_ascii(text: Column) -> Column:
    """Return whether the text is pure ASCII and therefore has no accents."""
    return F.octet_length(text) == F.length(text)


def strip_accents(lowercase_text: Column) -> Column:
    """Remove both precomposed and combining accents from lowercase text."""
    accent_map = _build_accent_map()
    without_marks = F.regexp_replace(lowercase_text, r"\p{Mn}", "")
    stripped = F.translate(
        without_marks, "".join(accent_map), "".join(accent_map.values())
    )
    return F.when(is_ascii(lowercase_text), lowercase_text).otherwise(stripped)


def fold_keyword(keyword: str, rule: int) -> str:
    """Fold a keyword for comparison with values folded by the same rule."""
    if rule == EXACT:
        return keyword
    if rule == IGNORE_CASE or keyword.isascii():
        return keyword.lower()
    accent_map = _build_accent_map()
    return "".join(
        accent_map.get(char, char) for char in _strip_combining_marks(keyword.lower())
    )


def keyword_forms(keyword: str) -> list[str]:
    """Return the keyword's folded form for each rule in `RULES`."""
    return [fold_keyword(keyword, rule) for rule in RULES]


def _strip_combining_marks(text: str) -> str:
    return "".join(char for char in text if unicodedata.category(char) != "Mn")


@cache
def _build_accent_map() -> dict[str, str]:
    """Map each lowercase character that decomposes into one base plus marks to that base."""
    accent_map = {}
    for char in map(chr, range(0x80, 0x10000)):
        nfd = unicodedata.normalize("NFD", char)
        if (
            len(nfd) > 1
            and char == char.lower()
            and len(base := _strip_combining_marks(nfd)) == 1
        ):
            accent_map[char] = base
    return accent_map
