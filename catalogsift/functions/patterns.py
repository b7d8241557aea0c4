"""Keyword patterns: ``%`` matches any sequence, ``_`` any one character; the rest is literal."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_KEYWORD_LENGTH = 128


def validate_keywords(keywords: Iterable[str] | None) -> list[str]:
    """Return the search keywords in report order, raising ``ValueError`` if they are invalid."""
    if isinstance(keywords, str):
        raise ValueError("keywords must be a list of strings, not one string")
    words = [] if keywords is None else list(keywords)
    if not words:
        raise ValueError("at least one keyword is needed")
    for word in words:
        if not isinstance(word, str) or not 0 < len(word) <= MAX_KEYWORD_LENGTH:
            raise ValueError(
                f"a keyword needs 1 to {MAX_KEYWORD_LENGTH} characters: {word!r}"
            )
    if len({word.lower() for word in words}) < len(words):
        raise ValueError(f"keywords must differ by more than case: {words!r}")
    return sort_keywords(words)


def sort_keywords(keywords: Iterable[str]) -> list[str]:
    """Sort keywords into flag column order: by lowercase form, then by exact form."""
    return sorted(keywords, key=lambda word: (word.lower(), word))


def anchor(keyword: str) -> str:
    """Return the keyword's longest literal substring, which every matching value must contain."""
    return max(re.split("[%_]", keyword), key=len)


def regex_parts(keyword: str) -> list[str]:
    """Return a fixed-length regex for each ``%``-separated part of a keyword."""
    return [
        ".".join(map(re.escape, part.split("_"))) for part in keyword.split("%") if part
    ]


def keyword_regex(keyword: str) -> str:
    """Build a Java regex that searches a value for the keyword.

    Each ``%``-separated part takes its leftmost match in an atomic group, so run time stays linear
    in the value's length for any number of wildcards; ``LIKE`` would backtrack through each one.
    """
    parts = regex_parts(keyword)
    if len(parts) == 1:
        return f"(?s){parts[0]}"
    return r"(?s)\A" + "".join(f"(?>.*?{part})" for part in parts)


def wildcards_to_regex(keyword: Column, any_run: str) -> Column:
    """Convert a keyword column to regexes, replacing each ``%`` with ``any_run``."""
    escaped = F.regexp_replace(keyword, r"[\\.\[\]{}()*+?^$|]", r"\\$0")
    return F.replace(F.translate(escaped, "_", "."), F.lit("%"), F.lit(any_run))


def keyword_regex_column(keyword: Column) -> Column:
    """Build the equivalent of `keyword_regex` for a keyword column."""
    return F.concat(
        F.lit(r"(?s)\A(?>.*?"), wildcards_to_regex(keyword, ")(?>.*?"), F.lit(")")
    )


def contains_keyword(value: Column, keyword: str) -> Column:
    """Return whether the value contains the keyword by exact comparison; null for null input."""
    literal = anchor(keyword)
    if literal == keyword:
        return value.contains(keyword)
    return value.contains(literal) & value.rlike(keyword_regex(keyword))
