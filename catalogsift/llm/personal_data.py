"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

Each text is scanned as is, and again after normalisation to undo obfuscation. Matches found only in
the normalised text are mapped back to source offsets. Every pattern runs in linear time.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsift.llm.columns import text_or_empty
from catalogsift.llm.disguises import DIGITS, LONE_DIGIT, NormalisedText

KINDS = ("email", "ip", "card", "phone")

# Common top-level domains, excluding those that are everyday English words, such as "in" and "to".
TOP_LEVEL_DOMAINS = """
    com org net edu gov mil info biz io dev app xyz example ai au br ca ch cn co cz de dk es eu fi
    fr gr hu ie jp kr mx nl nz pl pt ro ru se tr tw ua uk za
""".split()
# Words that mark a preceding "at" as a preposition, as in "at the dot com fair".
DETERMINERS = (
    "a an the this that each every one some any my your his her its our their".split()
)

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_PLAUSIBLE_DOMAIN = re.compile(
    rf"(?i)@(?!(?:{'|'.join(DETERMINERS)})\.).*\.(?:{'|'.join(TOP_LEVEL_DOMAINS)})(?![^.])"
)
_ASSIGNED_VALUE = re.compile(
    r"""[=:] {0,3}["']?([A-Za-z0-9_+/-][A-Za-z0-9_+/.-]{11,}+=*)"""
)
_SECRET_NAME = re.compile(
    r"""(?i)(?:token|secret|passw(?:or)?d|api.?key|_key)["']? {0,3}\Z"""
)

_SPANS = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
_ARROW_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)


class Span(NamedTuple):
    """The location of an identifier in its text, in code points, with ``end`` exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``spans``: every `Span` in the full ``text``, ordered by `KINDS` and then by position.

    Plain identifiers are the leftmost matches of each kind that pass validation: octets of at most
    255 for an IP address, 13 to 19 digits and a valid Luhn checksum for a card, and 9 to 15 digits
    after a plus sign for a phone. Obfuscated identifiers are also reported and may overlap plain
    ones. An email address obfuscated only with unbracketed words could be prose, so it must end in
    one of the `TOP_LEVEL_DOMAINS`.

    A null or empty text has no spans. Rows are scanned independently, including duplicate rows and
    ids, and empty input returns no rows. Other columns pass through, but an existing ``spans``
    column is replaced. Texts are never truncated, so each must fit in the memory of one task.
    """

    @F.arrow_udf(_SPANS)
    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_text = [find_spans(text.as_py()) for text in texts]
        return pa.array(spans_by_text, pa.list_(_ARROW_SPAN))

    return documents.withColumn("spans", detect_spans(text_or_empty()))


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each identifier in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans become one placeholder. A long value that contains a digit and is assigned to
    a token, secret, key or password becomes ``[SECRET]``; secrets without such a name are not
    detected. A null text stays null, and all rows and other columns are preserved.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            (redact(text.as_py()) for text in texts), pa.string(), size=len(texts)
        )

    return documents.withColumn(
        "text", F.when(F.isnotnull("text"), redact_texts(text_or_empty()))
    )


def find_spans(text: str) -> list[Span]:
    """Return the spans of all plain and obfuscated identifiers in a text."""
    plain = set(_find_identifiers(text))
    normalised = NormalisedText(text)
    matches = plain | set(
        _find_disguised_identifiers(text, normalised) if normalised.text != text else ()
    )
    if re.search("[0-9]", normalised.text) and normalised.apply(LONE_DIGIT):
        # Don't extend an already complete number with an adjacent digit word such as "one" or "un".
        candidates = _find_disguised_identifiers(text, normalised)
        matches |= {
            match
            for match in candidates
            if _trim_outer_digits(text, *match) not in matches
        }
    spans = [Span(*match, match not in plain) for match in matches]
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def redact(text: str) -> str:
    """Redact secrets and identifiers, including identifiers exposed by an adjacent redaction."""
    text = _ASSIGNED_VALUE.sub(_redact_secret, text)
    while spans := find_spans(text):
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: (span.start, -span.end)):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        text = "".join([*parts, text[cursor:]])
    return text


def _redact_secret(assignment: re.Match) -> str:
    start = assignment.start()
    has_secret_name = _SECRET_NAME.search(assignment.string, max(start - 16, 0), start)
    if has_secret_name and any(map(str.isdigit, assignment[1])):
        return assignment[0].removesuffix(assignment[1]) + "[SECRET]"
    return assignment[0]


def _find_disguised_identifiers(
    text: str, normalised: NormalisedText
) -> Iterator[tuple[str, int, int]]:
    """Yield identifiers in the normalised text with their source offsets, skipping likely prose."""
    for kind, norm_start, norm_end in _find_identifiers(normalised.text):
        start, end = normalised.source_span(norm_start, norm_end)
        if kind != "email":
            yield kind, start, end
        elif " " in text[start:end] and not re.search(r"[\[({<]", text[start:end]):
            if domain := _PLAUSIBLE_DOMAIN.search(
                normalised.text, norm_start, norm_end
            ):
                yield kind, *normalised.source_span(norm_start, domain.end())
        elif normalised.text[norm_end - 2 : norm_end].isalpha():
            yield kind, start, end


def _trim_outer_digits(
    text: str, kind: str, start: int, end: int
) -> tuple[str, int, int]:
    words = text[start:end].lower().split(" ")
    leading, trailing = (
        len(word) + 1 if word in DIGITS else 0 for word in (words[0], words[-1])
    )
    return kind, start + leading, end - trailing


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    # Scan backwards from each domain to avoid rescanning a long word from every character.
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
