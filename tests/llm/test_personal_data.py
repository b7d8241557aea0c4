"""Tests for detecting and redacting plain and obfuscated PII. All identifiers are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catalogsift.llm.personal_data import (
    find_personal_data,
    find_spans,
    redact,
    redact_personal_data,
)
from tests.llm import brute_force
from tests.llm.samples import (
    LONG_DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    bag,
    create_documents_df,
)

TEXT_FRAGMENTS = [
    *"a@._-+ ()0é😀",
    "b.c",
    "1.2",
    ".255",
    ".256",
    "4111 1111 ",
    "1111 1111",
    "555 0100",
]
OBFUSCATIONS = [" at ", " dot ", "[at]", " one", " two", "\u200b", "＠", "⒛", "plus "]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "a@b.c", *OBFUSCATIONS]), max_size=30
    ).map("".join)
)
def test_plain_spans_match_brute_force(text):
    spans = find_spans(text)
    plain_spans = [span[:3] for span in spans if not span.disguised]
    assert plain_spans == list(brute_force.find_plain_identifiers(text))
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert not find_spans(redact(text))


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "kim [at] example [dot] org"),
        ("email", "kim dot lee AT mail dot example DOT org"),
        ("email", "kim(at)example.org"),
        ("email", "kim  [at]  example  [dot]  org"),
        ("email", "kim  at  example  dot  org"),
        ("ip", "192.0.two.1"),
        ("ip", "192 dot 0 dot 2 dot one"),
        ("card", "4111 1111 1111 111 one"),
        ("card", "four 111 1111 1111 1111"),
        ("email", "k\u200bim＠ехаmple．оrg"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "𝟏𝟗𝟐.٠.２.①"),
        ("card", "four one one one 1111 1111 one one one ONE"),
        ("card", "vier eins eins eins-1111-1111-1111"),
        ("phone", "plus one (five five five) five five five-0100"),
        ("phone", "+1\u00a0555‑555‑0100"),
    ],
)
def test_obfuscated_span_maps_to_original_offsets(kind, disguise):
    prefix = "😀 ﬁrst\u200d two three (at) once: "
    (span,) = find_spans(f"{prefix}{disguise}; the end")
    assert span == (kind, len(prefix), len(prefix) + len(disguise), True)


@pytest.mark.parametrize(
    "text",
    [
        "look at example.org for more",
        "we met at noon. Dot came too",
        "buy 10 @ 2.50 each",
        "She stared at a dot on the wall",
        "see you @ home.Then we left",
        "he laughed at the dot com boom",
        "aim at red dot in the middle",
        "one two three four five six seven eight nine",
        "Заказ на сто рублей. Ещё",
        "version 1.2.3, address 1.2.3.256, card 4111 1111 1111 1112",
    ],
)
def test_text_without_pii_is_unchanged(text):
    assert redact(text) == text


def test_adjacent_and_overlapping_spans_are_fully_redacted():
    assert redact("+1 555 555 0100 4111111111111111 un") == "[PHONE] [CARD] un"
    assert redact("192.0.2.1 4111 1111 1111 1111") == "[IP] [CARD]"
    assert redact("kim dot lee@example.org or a@192.0.2.1") == "[EMAIL] or [EMAIL]"


def test_digit_word_next_to_complete_number_is_not_redacted():
    assert (
        redact("+1 555 555 0100 un jour, one 4111111111111111")
        == "[PHONE] un jour, one [CARD]"
    )


def test_assigned_secrets_are_redacted():
    assert redact('token = "f00d0123456789abcdef" and') == 'token = "[SECRET]" and'
    assert redact("{'API_KEY': 'x1y2z3x1y2z3=='}") == "{'API_KEY': '[SECRET]'}"
    for text in (
        "the secret: understatement",
        "commit = f00d0123456789abcdef",
        "token = 12",
    ):
        assert redact(text) == text


def generate_obfuscated_identifier(rng):
    def obfuscate_digits(digits):
        digit_words = "zero one two three four five six seven eight nine".split()
        return " ".join(
            rng.choice([digit, digit_words[int(digit)]]) for digit in digits
        )

    def choose_separator(*separators):
        padding = " " * rng.randint(1, 3)
        return padding + rng.choice(separators) + padding

    dot = choose_separator("dot", "[dot]", "(DOT)", "{.}", "punkt")
    at = choose_separator("at", "[at]", "(AT)", "@", "<at>")
    return rng.choice(
        [
            (
                "email",
                f"user{rng.randrange(99)}{at}example{dot}{rng.choice(['org', 'de'])}",
            ),
            (
                "ip",
                dot.join(["192", "0", "2", obfuscate_digits(str(rng.randrange(10)))]),
            ),
            ("card", obfuscate_digits("4111111111111111")),
            ("phone", f"plus {obfuscate_digits(f'155555501{rng.randrange(100):02}')}"),
        ]
    )


def test_precision_and_recall_on_generated_obfuscations():
    rng, false_positives = random.Random(0), []
    distractors = (
        "at dot @ a the on in it one two plus home wall we saw 7 point net".split()
    )
    for _ in range(2000):
        prefix, suffix = (" ".join(rng.choices(distractors, k=20)) for _ in range(2))
        kind, identifier = generate_obfuscated_identifier(rng)
        text = f"{prefix}: {identifier}; {suffix}"
        matches = [
            (span.kind, text[span.start : span.end]) for span in find_spans(text)
        ]
        # A phone number is still complete without a lone spelled-out final digit.
        truncated = re.sub(r"^(plus.*[0-9]) [a-z]+$", r"\1", identifier)
        matches.remove(
            (kind, identifier if (kind, identifier) in matches else truncated)
        )
        false_positives += matches
    # The random distractors occasionally form an email address such as "home at wall dot net".
    assert all(
        kind == "email" and value.endswith(" dot net")
        for kind, value in false_positives
    )
    assert len(false_positives) < 30


def test_handles_edge_cases_and_long_documents(spark):
    long_texts = [text for _, text in LONG_DOCUMENTS] + ["9" * 300_000, "@" * 300_000]
    pii_rows = [
        (doc_id, f"{text} kim@example.org") for doc_id, text in enumerate(long_texts)
    ]
    documents_df = create_documents_df(spark, pii_rows + EDGE_CASE_DOCUMENTS, "spans")
    result_df = find_personal_data(documents_df)
    assert result_df.count() == documents_df.count()
    assert set(bag(result_df.selectExpr("doc_id", "inline(spans)"))) == {
        (doc_id, "email", len(text) - 15, len(text), False) for doc_id, text in pii_rows
    }
    redacted_rows = [
        (doc_id, f"{text} [EMAIL]") for doc_id, text in enumerate(long_texts)
    ]
    expected_df = create_documents_df(
        spark, redacted_rows + EDGE_CASE_DOCUMENTS, "spans"
    )
    assert bag(redact_personal_data(documents_df)) == bag(expected_df)
    assert find_personal_data(create_documents_df(spark, [])).collect() == []
