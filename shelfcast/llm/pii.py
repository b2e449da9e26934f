"""Detect and redact PII, including obfuscated PII, with offsets into the original text.

A chain of transducers normalises obfuscated text. Each one rewrites the text and records the source
range of its replacements, so a span in the normalised text can be mapped back through the chain.
The detectors run both before and after the chain, so normalisation never hides a plain match.
"""

from __future__ import annotations

import html
import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from shelfcast.llm.texts import apply_to_texts, to_list

PII_KINDS = ("email", "ip", "card", "phone")

# Maps Cyrillic and Greek letters and CJK full stops to their ASCII lookalikes.
_HOMOGLYPHS = dict(
    zip(
        "асԁеһіјкӏморԛѕԝху" "АВСЕНІЈКМОРЅТХУ" "αικνορυ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "。｡",
        "acdehijklmopqswxy" "ABCEHIJKMOPSTXY" "aikvopu" "ABEZHIKMNOPTYX" "..",
        strict=True,
    )
)

# The names of 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_WORD = f"(?:{'|'.join(_DIGIT_BY_NAME)})"

# After a complete plain number, these words for 1 are far more likely to be articles or pronouns.
_ARTICLE = re.compile(r"(?i)\W+(?:one|un|uno)")

# Letters that resemble digits. Only converted in words with a real digit and no other letters.
_LETTER_TO_DIGIT = str.maketrans("OoIl", "0011")
_MIXED_NUMBER = r"\b(?=[OoIl]*+[0-9])(?=[0-9]*+[OoIl])[0-9OoIl]++\b"

# "At" and "dot" are also ordinary words, so without brackets they only match before these TLDs.
_TOP_LEVEL_DOMAIN = r"(?:com|org|net|edu|gov|info|io|co|uk|eu|de|fr|es)\b"
_DOT_WORD = r"(?:dot|punkt|punto)"
_OPEN, _CLOSE = r" ?[\[({<] ?", r" ?[\])}>] ?"
_BRACKETED_DOT = rf"{_OPEN}(?:{_DOT_WORD}|point|\.){_CLOSE}"
_OBFUSCATED_DOT = rf"(?: {_DOT_WORD} |{_BRACKETED_DOT})"
_DOMAIN_LABEL = r"[a-z0-9-]{1,63}+"
_DOMAIN_LABELS = rf"(?:{_DOMAIN_LABEL}(?:\.|{_OBFUSCATED_DOT})){{0,5}}"

_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A half-open range of code points."""

    kind: str
    start: int
    end: int


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class RewrittenText:
    """A transducer's output text and its length-changing edits."""

    text: str
    edits: list[_Edit]

    def to_source(self, span: Span) -> Span:
        return Span(
            span.kind, self._origin(span.start)[0], self._origin(span.end - 1)[1]
        )

    def _origin(self, offset: int) -> tuple[int, int]:
        """Return the source range of the character at ``offset``."""
        n_prior_edits = bisect_right(self.edits, offset, key=lambda edit: edit.start)
        if n_prior_edits:
            edit = self.edits[n_prior_edits - 1]
            if offset < edit.end:
                return edit.source_start, edit.source_end
            offset += edit.source_end - edit.end
        return offset, offset + 1


class Transducer:
    """Replaces each match of ``pattern`` with ``replacement`` and tracks offset changes."""

    def __init__(
        self, pattern: str, replacement: str | Callable[[re.Match], str]
    ) -> None:
        self._pattern = re.compile(pattern)
        self._output = replacement if callable(replacement) else lambda _: replacement

    def __call__(self, text: str) -> RewrittenText:
        parts, edits, cursor, shift = [], [], 0, 0
        for match in self._pattern.finditer(text):
            (start, end), replacement = match.span(), self._output(match)
            parts += text[cursor:start], replacement
            if len(replacement) != end - start:
                edits.append(
                    _Edit(start + shift, start + shift + len(replacement), start, end)
                )
                shift += len(replacement) - (end - start)
            cursor = end
        return RewrittenText("".join([*parts, text[cursor:]]), edits)


@cache
def _normalise_character(character: str) -> str:
    """Map a character to its ASCII equivalent, if any, and drop invisible characters."""
    category = unicodedata.category(character)
    if category == "Nd":
        return str(unicodedata.decimal(character))
    if category in ("Cf", "Pd"):
        return "" if category == "Cf" else "-"
    normalised = _HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return normalised if normalised.isascii() else character


_TRANSDUCERS = (
    Transducer(
        r"&#?\w{2,8};|%(?:40|2[BEbe])", lambda match: unquote(html.unescape(match[0]))
    ),
    Transducer(
        r"[^\x00-\x7f\xc0-\u024f]", lambda match: _normalise_character(match[0])
    ),
    Transducer(
        rf"(?i)\b({_DIGIT_WORD})\b(?:(?:, |[ ,-])(?={_DIGIT_WORD}\b))?",
        lambda match: _DIGIT_BY_NAME.get(match[1].lower(), match[0]),
    ),
    Transducer(_MIXED_NUMBER, lambda match: match[0].translate(_LETTER_TO_DIGIT)),
    Transducer(
        r"(?i)\b(?:double|(triple)) ([0-9])",
        lambda match: match[2] * (2 + bool(match[1])),
    ),
    Transducer(
        r"(?i)oh(?<=[0-9] oh)(?: oh)*+\b", lambda match: "0" * len(match[0].split())
    ),
    Transducer(r"(?i)\bplus ?(?=[0-9])", "+"),
    Transducer(rf"(?i)([_-])(at|{_DOT_WORD})\1", lambda match: f" {match[2]} "),
    Transducer(r"(?<=[a-z0-9])(?:AT|DOT)(?=[a-z0-9])", lambda match: f" {match[0]} "),
    Transducer(rf"(?i){_OPEN}(?:at|arroba|@){_CLOSE}", "@"),
    # "Look at example.com" is prose, unlike "kim at example dot com" and "kim7 at example.com".
    Transducer(
        rf"(?i) at (?!the )(?={_DOMAIN_LABELS}{_DOMAIN_LABEL}{_OBFUSCATED_DOT}{_DOMAIN_LABELS}{_TOP_LEVEL_DOMAIN})",
        "@",
    ),
    Transducer(
        rf"(?i) (?:@|(?<=[0-9] )at) (?={_DOMAIN_LABELS}{_TOP_LEVEL_DOMAIN})", "@"
    ),
    Transducer(rf"(?i){_BRACKETED_DOT}", "."),
    Transducer(
        rf"(?i) {_DOT_WORD} (?=[0-9]|{_DOMAIN_LABELS}(?:{_TOP_LEVEL_DOMAIN}|{_DOMAIN_LABEL}@))",
        ".",
    ),
)

# Every identifier, plain or obfuscated, contains a match for this pattern (RE2 syntax).
_PREFILTER_PATTERN = (
    r"[0-9@&\[({<]|[^\x00-\x7f\xc0-\x{24f}]|DOT|"
    rf"(?i:\b(?:{_DIGIT_WORD}|double|triple)\W+(?:{_DIGIT_WORD}|oh)\b|(?:\b|_){_DOT_WORD}(?:\b|_))"
)


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each domain to its local part, which guarantees linear time."""
    lower_bound = 0
    for domain in _DOMAIN.finditer(text):
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(_LOCAL_CHARACTERS)
        )
        lower_bound = domain.start()
        if start < lower_bound:
            yield Span("email", start, domain.end())
            lower_bound = domain.end()


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(found) if digit.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


def _find_plain_spans(text: str) -> list[Span]:
    numeric_detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in numeric_detectors:
        matches = pattern.finditer(text)
        spans += (Span(kind, *match.span()) for match in matches if is_valid(match[0]))
    return spans


def _find_normalised_spans(text: str) -> list[Span]:
    """Run the detectors on the normalised text and map the spans back to source offsets."""
    rewrites = []
    for transducer in _TRANSDUCERS:
        rewrite = transducer(text)
        if rewrite.text != text:
            rewrites.append(rewrite)
            text = rewrite.text
    spans = _find_plain_spans(text) if rewrites else []
    for rewrite in reversed(rewrites):
        spans = [rewrite.to_source(span) for span in spans]
    return spans


def find_pii_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Return ``(kind, start, end, disguised)`` tuples sorted by start, kind and end."""
    candidates = [(*span, False) for span in _find_plain_spans(text)]
    candidates += [(*span, True) for span in _find_normalised_spans(text)]
    plain_end_by_kind = dict.fromkeys(PII_KINDS, 0)
    spans = []
    for kind, start, end, is_obfuscated in sorted(candidates, key=lambda span: span[1]):
        if not is_obfuscated:
            plain_end_by_kind[kind] = end
        plain_end = plain_end_by_kind[kind]
        is_duplicate = end <= plain_end or (
            start < plain_end and _ARTICLE.fullmatch(text, plain_end, end)
        )
        if not is_obfuscated or not is_duplicate:
            spans.append((kind, start, end, is_obfuscated))
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2]))


def _redact_text(text: str) -> str:
    """Redact repeatedly until no PII is found, since one identifier can hide the end of another."""
    while spans := find_pii_spans(text):
        parts, cursor = [], 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += text[cursor:start], f"[{kind.upper()}]"
            cursor = max(cursor, end)
        text = "".join([*parts, text[cursor:]])
    return text


def _with_prefilter_flags(texts: pa.Array) -> Iterator[tuple[str, bool]]:
    return zip(
        to_list(texts), to_list(pc.match_substring_regex(texts, _PREFILTER_PATTERN))
    )


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the ``kind, start, end, disguised`` of each PII match in ``text``.

    Detects email addresses, IPv4 addresses, card numbers of 12 to 19 digits that pass the Luhn
    check, and international phone numbers of 9 to 15 digits. Plain matches of the same kind are
    leftmost and non-overlapping. An obfuscated span is included unless a plain span of the same kind
    contains it.

    Null or empty text has no spans. Runtime is linear in the text length. Rows are processed
    independently, so duplicates get identical results and empty input produces empty output.
    """
    fields = {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }

    def find_spans(texts: pa.Array) -> pa.Array:
        spans = [
            find_pii_spans(text) if is_candidate else []
            for text, is_candidate in _with_prefilter_flags(texts)
        ]
        return pa.array(spans, pa.list_(pa.struct(fields)))

    return_type = "array<struct<kind string, start long, end long, disguised boolean>>"
    return documents.withColumn(
        "spans", apply_to_texts("text", find_spans, return_type)
    )


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each span detected by :func:`find_personal_data` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged into one tag. Null text stays null.
    """

    def redact(texts: pa.Array) -> pa.Array:
        redacted = [
            _redact_text(text) if is_candidate else None
            for text, is_candidate in _with_prefilter_flags(texts)
        ]
        return pa.array(redacted, pa.string())

    return documents.withColumn(
        "text", coalesce(apply_to_texts("text", redact, "string"), "text")
    )
