"""Transducers that deobfuscate identifiers while tracking source character offsets."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from operator import attrgetter
from typing import NamedTuple

# Maps Cyrillic, Greek and punctuation homoglyphs to their ASCII equivalents.
HOMOGLYPHS = (
    str.maketrans("АВЕКМНОРСТХаеорсухѕіј", "ABEKMHOPCTXaeopcyxsij")
    | str.maketrans("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινορ", "ABEZHIKMNOPTYXaivop")
    | str.maketrans("‐‒–−。", "----.")
)

# The digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGITS = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}

_DIGIT_NAME = rf"(?:{'|'.join(DIGITS)})\b"
_SPELLED_DIGIT = re.compile(rf"({_DIGIT_NAME})(?:,? (?={_DIGIT_NAME}))?", re.IGNORECASE)
_GAP, _ANY_GAP = " {1,8}+", " {0,8}+"


def _bracketed_regex(words: str) -> str:
    return rf"{_ANY_GAP}[\[({{<]{_ANY_GAP}(?:{words}){_ANY_GAP}[\])}}>]{_ANY_GAP}"


_DOT = (
    _bracketed_regex(r"dot|punkt|point|punto|\.") + f"|{_GAP}(?:dot|punkt|punto){_GAP}"
)
# Treat a bare "at" as prose unless the domain that follows is also obfuscated.
_BARE_AT = rf"{_GAP}(?:@{_GAP}|(?:at|arroba){_GAP}(?=[a-z0-9.-]++(?:{_DOT})))"
_AT = f"{_bracketed_regex('at|arobase|arroba|@')}|{_BARE_AT}"
# Lets the regex fail fast on spaces between ordinary words.
_SEPARATOR_LOOKAHEAD = r"(?=[\[({<]| (?:[ \[({<@]|at |arr|dot|pun))"


class Edit(NamedTuple):
    """A span of a transducer's output and the input span it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Rewrites every match of a pattern, leaving the remaining text unchanged."""

    pattern: re.Pattern
    rewrite: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and its edits, ordered by position."""
        edits = []

        def replace(match: re.Match) -> str:
            replacement = self.rewrite(match[0])
            if replacement != match[0]:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, text), edits


def _normalise_character(character: str) -> str:
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalised = unicodedata.normalize("NFKC", character).translate(HOMOGLYPHS)
    return normalised if normalised.isascii() else character


def _words_to_digits(spelled: str) -> str:
    return _SPELLED_DIGIT.sub(
        lambda match: DIGITS.get(match[1].lower(), match[0]), spelled
    )


TRANSDUCERS = (
    # Normalise homoglyphs and strip invisible characters, leaving accented Latin letters unchanged.
    Transducer(re.compile(r"[^\x00-\x7f\xc0-\u017e]"), _normalise_character),
    # Convert runs of two or more spelled-out digits, optionally with numerals between them.
    # A single spelled-out digit is treated as prose.
    Transducer(
        re.compile(
            rf"(?i)\b{_DIGIT_NAME}(?:(?:{_DOT}|[ ,.()0-9-]){{1,20}}+{_DIGIT_NAME})++"
        ),
        _words_to_digits,
    ),
    Transducer(re.compile(rf"(?i)\bplus ?(?=[0-9]|{_DIGIT_NAME})"), lambda _: "+"),
    Transducer(re.compile(f"(?i){_SEPARATOR_LOOKAHEAD}(?:{_AT})"), lambda _: "@"),
    Transducer(re.compile(f"(?i){_SEPARATOR_LOOKAHEAD}(?:{_DOT})"), lambda _: "."),
    # Separate a card number from an adjacent number, or they would parse as one overlong number.
    Transducer(
        re.compile(r" (?:(?<=\d )(?=\d{13})|(?<=\d{13} )(?=\d))"), lambda _: "\n"
    ),
)

# A single spelled-out digit next to a numeral may or may not be part of it, so both are tried.
LONE_DIGIT = Transducer(
    re.compile(rf"(?i)\b(?:(?<=[0-9][ .-])|(?=\w++[ .-][0-9])){_DIGIT_NAME}"),
    _words_to_digits,
)


class NormalisedText:
    """Text normalised by a chain of transducers, with an offset mapping back to the source."""

    def __init__(
        self, source: str, transducers: Sequence[Transducer] = TRANSDUCERS
    ) -> None:
        self.text = source
        self._layers: list[list[Edit]] = []
        for transducer in transducers:
            self.apply(transducer)

    def apply(self, transducer: Transducer) -> bool:
        """Apply another transducer and return whether it changed the text."""
        self.text, edits = transducer.apply(self.text)
        self._layers.append(edits)
        return bool(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalised text back to its source span."""
        for edits in reversed(self._layers):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: Sequence[Edit], position: int) -> tuple[int, int]:
    if n_preceding := bisect_right(edits, position, key=attrgetter("start")):
        edit = edits[n_preceding - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1
