"""Tokenization, occurrence counts and edit distances for source text and names."""

import re
import sys
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache, reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex character class contents (without brackets), valid in both Spark and Arrow.
LETTERS = r"\p{L}"
LETTERS_AND_DIGITS = r"\p{L}\p{Nd}"
IDENTIFIER_CHARS = f"{LETTERS_AND_DIGITS}_"
DOTTED_NAME_CHARS = f"{IDENTIFIER_CHARS}."

_MAX_CHAR_BYTES = 4

# Java lookbehind works on code points only if the pattern contains a character above U+FFFF.
_ASTRAL_LETTER = "\N{DESERET SMALL LETTER LONG I}"


def extract_runs(text: Column, char_class: str) -> Column:
    """Extract the maximal runs of characters in ``char_class``, in order."""
    return F.regexp_extract_all(text, F.lit(f"[{char_class}]++"), 0)


def negative_lookbehind(char_class: str) -> str:
    """Build a regex asserting that the previous character is not in ``char_class``."""
    return f"(?<![{char_class}{_ASTRAL_LETTER}])"


def with_word_boundaries(regex: str, char_class: str) -> str:
    """Restrict a fixed-length ``regex`` to matches with no adjacent character in ``char_class``.

    The lookarounds come last, so they run only where ``regex`` itself has matched.
    """
    return f"{regex}(?![{char_class}])(?<![{char_class}{_ASTRAL_LETTER}]{regex})"


def case_insensitive_regex(word: str) -> str:
    """Build a regex matching exactly the strings with the same lowercase form as ``word``."""
    variants = _build_case_variants()
    return "".join(
        f"[{re.escape(char + variants.get(char, ''))}]" for char in word.lower()
    )


@cache
def _build_case_variants() -> dict[str, str]:
    """Map each lowercase form to the other characters that lowercase to it."""
    variants: dict[str, str] = {}
    for char in map(chr, range(sys.maxunicode + 1)):
        if (lowered := char.lower()) != char:
            variants[lowered] = variants.get(lowered, "") + char
    return variants


def split_camel_case(text: Column) -> Column:
    """Insert a space at each camel case boundary, so ``RowLock`` becomes ``Row Lock``."""
    return F.regexp_replace(text, r"(?=\p{Lu})(?<=\p{Ll})", " ")


def normalize_words(text: Column) -> Column:
    """Extract lowercase words, splitting identifiers on underscores, digits and camel case."""
    return extract_runs(F.lower(split_camel_case(text)), LETTERS)


def occurrences(text: Column, literal: str) -> Column:
    """Count the non-overlapping occurrences of ``literal``, from left to right."""
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(literal))
    )
    return (removed_bytes / len(literal.encode())).cast("int")


def contains_any(text: Column, literals: Iterable[str]) -> Column:
    """Return whether the text contains at least one of the literals."""
    return reduce(or_, (text.contains(literal) for literal in literals))


def lowered_contains_any(text: Column, literals: Iterable[str]) -> Column:
    """Apply `contains_any` to lowercased text, lowercasing once instead of once per literal."""
    return F.exists(
        F.array(F.lower(text)), lambda lowered: contains_any(lowered, literals)
    )


def mask_unmatched_lines(fragment: Column, literals: Sequence[str]) -> Column:
    """Blank out the lines of a fragment whose lowercase form contains none of the literals.

    The first and last lines are always kept, since they may continue in adjacent fragments.
    All lines are kept if any literal spans multiple lines.
    """
    if any("\n" in literal for literal in literals):
        return fragment

    def mask_line(line: Column, index: Column) -> Column:
        should_keep = (
            (index == 0)
            | fragment.endswith(line)
            | lowered_contains_any(line, literals)
        )
        return F.when(should_keep, line).otherwise("")

    return F.array_join(F.transform(F.split(fragment, "\n"), mask_line), "\n")


def truncate_middle(
    text: Column, keep_full: Column, margin: int, filler: str
) -> Column:
    """Replace all but the first and last ``margin`` characters with ``filler``.

    Text is unchanged if it is short or ``keep_full`` is true. A fragment without a match is needed
    only at its boundaries with adjacent fragments, so its middle need not be shuffled. Sizes are
    measured in bytes, since counting characters scans the whole text.
    """
    margin_bytes = _MAX_CHAR_BYTES * margin
    tail_bytes = F.substring(text.cast("binary"), -margin_bytes, margin_bytes)
    head = F.left(text, F.lit(margin))
    tail = F.right(tail_bytes.cast("string"), F.lit(margin))
    is_short = F.octet_length(text) <= _MAX_CHAR_BYTES * (2 * margin + len(filler))
    return F.when(is_short | keep_full, text).otherwise(
        F.concat(head, F.lit(filler), tail)
    )


def fragment_interior(fragment: Column, separator: str) -> Column:
    """Return the text between the first and last separator, which cannot span fragments."""
    head_len, tail_len = (
        F.length(F.substring_index(fragment, separator, end)) for end in (1, -1)
    )
    return F.substr(
        fragment, head_len + 2, F.length(fragment) - head_len - tail_len - 2
    )


def fragment_edges(fragment: Column, separator: str) -> Column:
    """Return the fragment with its `fragment_interior` removed."""
    head, tail = (F.substring_index(fragment, separator, end) for end in (1, -1))
    edges = F.concat(head, F.lit(separator), tail)
    return F.when(fragment.contains(separator), edges).otherwise(fragment)


def fuzzy_prefilter(value: Column, keyword: str, max_edits: int) -> Column:
    """Build a cheap filter that keeps all values within ``max_edits`` by `substring_edit_distance`.

    Each edit removes at most two of the keyword's bigrams and one of its characters.
    """
    bigrams = [keyword[i : i + 2] for i in range(len(keyword) - 1)]
    shared_bigrams = reduce(
        add, (value.contains(gram).cast("int") for gram in bigrams), F.lit(0)
    )
    counts = (
        F.least(occurrences(value, char), F.lit(n))
        for char, n in Counter(keyword).items()
    )
    has_enough_bigrams = shared_bigrams >= len(bigrams) - 2 * max_edits
    return has_enough_bigrams & (reduce(add, counts) >= len(keyword) - max_edits)


def substring_edit_distance(value: Column, keyword: str, max_edits: int) -> Column:
    """Return the minimum edit distance of a substring to ``keyword``; null above ``max_edits``."""
    widths = range(max(len(keyword) - max_edits, 0), len(keyword) + max_edits + 1)

    def min_distance_at(start: Column) -> Column:
        substrings = (F.substring(value, start, width) for width in widths)
        return F.array_min(
            F.array(*(F.levenshtein(sub, F.lit(keyword)) for sub in substrings))
        )

    starts = F.sequence(F.lit(1), F.greatest(F.length(value) - widths[0] + 1, F.lit(1)))
    distances = F.filter(
        F.transform(starts, min_distance_at), lambda edits: edits <= max_edits
    )
    return F.when(value.contains(keyword), 0).otherwise(F.array_min(distances))


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream filters do not recompute it.

    The optimizer inlines a projected expression into every reference in a later filter, but it
    does not inline generators.
    """
    return F.explode(F.array(value))
