"""Test detection of plain and obfuscated PII. All addresses and numbers are synthetic."""

import re
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import pii

CARD = "4539 1488 0343 6467"
OBFUSCATED_PII = [
    ("email", "jоhn@ехаmple.com"),
    ("email", "kim [at] example (dot) org"),
    ("email", "kim AT example DOT com"),
    ("email", "kim dot lee at mail dot example dot net"),
    ("email", "kim7 at example.com"),
    ("email", "ki​m＠exam­ple．com"),
    ("email", "oﬃce@example.com"),
    ("email", "kim%40example%2Ecom"),
    ("email", "&#107;im&commat;example&#x2e;org"),
    ("email", "kim_at_example_dot_com"),
    ("email", "kimATexampleDOTcom"),
    ("ip", "l92.0.2.1O"),
    ("ip", "one nine two dot zero dot two dot one"),
    ("ip", "192[.]0[.]2[.]1"),
    ("phone", "plus four four 20 seven nine four six, zero nine five eight"),
    ("phone", "+49 eins fünf eins zwei drei vier fünf sechs"),
    ("phone", "+١ ٢٠٢ ٥٥٥–٠١٧٣"),
    ("phone", "plus one two oh two triple five oh one seven three"),
    ("card", "4539 l488 O343 6467"),
    ("card", "4539 one four double eight 0343 6467"),
    ("card", "４５３９ 1488 zero three four three 6467"),
]


def passes_luhn(digits: str) -> bool:
    values = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def reference_spans(text: str) -> list[tuple]:
    """Find PII spans using the conventional, unoptimized regex for each of the four types."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda address, _: max(map(int, address.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, d: 12 <= len(d) <= 19 and passes_luhn(d),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    spans = [
        (kind, *match.span(), False)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [*"a@.+- (é😀\n", "0", "25", "256", "0000", "a.b", "1.2.", CARD]
TEXT_FRAGMENTS += [
    " at ",
    " dot ",
    "com",
    "one",
    " oh",
    "triple ",
    "_at_",
    "_dot_",
    "DOT",
    "O",
    "&commat;",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_plain_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = pii.find_pii_spans(text)
    assert [span for span in spans if not span[3]] == reference_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)
    assert not spans or next(pii._with_prefilter_flags(pa.array([text])))[1]


@pytest.mark.parametrize(("kind", "written"), OBFUSCATED_PII)
def test_obfuscated_pii_maps_to_original_offsets(kind, written):
    prefix = "ﬁrst two​ 😀 [at] things: "
    expected = (kind, len(prefix), len(prefix) + len(written), True)
    assert [
        span for span in pii.find_pii_spans(f"{prefix}{written}; bye") if span[3]
    ] == [expected]
    assert next(pii._with_prefilter_flags(pa.array([written])))[1]


@pytest.mark.parametrize(
    "text",
    [
        "look at example.com",
        "look at the dot com years",
        "one or two at nine",
        "1.2.3.256",
        "see stay-at-home.org",
        "oh, a double room for two",
        "I.O.l.o",
        "salt &amp; pepper",
    ],
)
def test_no_false_positives_on_ordinary_text(text):
    assert pii.find_pii_spans(text) == []
