"""PII detection: find candidates by regex, validate them by checksum and score them by context.

The four *base* kinds (email, ip, card, phone) are reported regardless of score. The other kinds
share their formats with non-sensitive numbers, so they must reach a minimum score to be reported.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column

from cohortwise.llm.batches import map_texts
from cohortwise.workspace import pickle_module_by_value

BASE_KINDS = ("email", "ip", "card", "phone")
MIN_SCORE = 0.5
CHARS_BEFORE, CHARS_AFTER = 40, 20
CONTEXT_WEIGHT = 0.35

# Words indicating that a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy invoice isbn order part serial sku tracking version".split()
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"

_LETTERS = re.compile(r"[^\W\d_]+")
_DIGIT_OR_SIGN = re.compile(r"[0-9@:=]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")

CandidateFinder = Callable[[str], Iterator[tuple[int, int]]]


class Span(NamedTuple):
    """A detected PII span. Offsets are zero-based code point indices, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_card(text: str) -> bool:
    return 14 <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return len([group for group in text.split(":") if group]) >= 3


def _is_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _make_regex_finder(pattern: str) -> CandidateFinder:
    """Build a finder that yields the span of each match, or of its capture group if it has one."""
    compiled = re.compile(pattern)
    return lambda text: (
        match.span(compiled.groups) for match in compiled.finditer(text)
    )


def _find_email_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Match the domain, then scan backward, since trying every start is quadratic on long words."""
    offset = 0
    for domain in _DOMAIN.finditer(text):
        start = offset + len(text[offset : domain.start()].rstrip(_LOCAL_PART_CHARS))
        offset = domain.start()
        if start < domain.start():
            offset = domain.end()
            yield start, domain.end()


def _find_iban_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield each match, then its space-delimited prefixes, as it may include a trailing word."""
    for match in _IBAN.finditer(text):
        end = match.end()
        while end > match.start():
            yield match.start(), end
            end = text.rfind(" ", match.start(), end)


@dataclass(frozen=True)
class _Recognizer:
    kind: str
    propose: CandidateFinder
    confirm: Callable[[str], bool]
    score: float
    context_words: str

    def spans(self, text: str) -> Iterator[Span]:
        for start, end in self.propose(text):
            if self.confirm(text[start:end]):
                context = (
                    text[max(0, start - CHARS_BEFORE) : start],
                    text[end : end + CHARS_AFTER],
                )
                words = set(_LETTERS.findall(" ".join(context).lower()))
                context_score = bool(words & set(self.context_words.split())) - bool(
                    words & NEGATIVE_CONTEXT_WORDS
                )
                score = min(1.0, max(0.0, self.score + CONTEXT_WEIGHT * context_score))
                yield Span(self.kind, start, end, round(score, 2))


_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
)
_IP_CONTEXT_WORDS = "address client host ip ipv login server"
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)

_RECOGNIZERS = (
    _Recognizer(
        "email",
        _find_email_candidates,
        bool,
        0.9,
        "contact correo courriel email mail write",
    ),
    _Recognizer(
        "ip",
        _make_regex_finder(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
        _is_ip,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    _Recognizer(
        "card",
        _make_regex_finder(r"[0-9]+(?:[ -][0-9]+)*"),
        _is_card,
        0.8,
        _CARD_CONTEXT_WORDS,
    ),
    _Recognizer(
        "phone",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
    _Recognizer(
        "iban",
        _find_iban_candidates,
        passes_mod_97,
        0.9,
        "account bank compte cuenta iban konto",
    ),
    # A card number followed by other digits, such as its expiry date.
    _Recognizer(
        "embedded_card",
        _make_regex_finder(r"\b[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3}\b"),
        _is_card,
        0.4,
        _CARD_CONTEXT_WORDS,
    ),
    _Recognizer(
        "ssn",
        _make_regex_finder(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_ssn,
        0.4,
        "social ssn taxpayer",
    ),
    _Recognizer(
        "local_phone",
        _make_regex_finder(
            r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}\b"
        ),
        lambda text: 9 <= len(_extract_digits(text)) <= 12,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    _Recognizer(
        "ipv6",
        _make_regex_finder(
            r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
        ),
        _is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    # The value in a key-value pair; only the key identifies it as a password.
    _Recognizer(
        "password",
        _make_regex_finder(r"""[:=] ?["']?([^\s"',;:=]{8,})"""),
        lambda text: bool(_extract_digits(text) and _LETTERS.search(text))
        and not text.startswith("//"),
        0.2,
        "contraseña passwd password passwort pwd secret token",
    ),
)


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans in ``text``, sorted by start offset and then by recognizer order.

    Base spans of different kinds may overlap. Other spans are skipped if already fully covered.
    """
    if not _DIGIT_OR_SIGN.search(text):
        return []
    spans, covered = [], bytearray(len(text))
    for recognizer in _RECOGNIZERS:
        for span in recognizer.spans(text):
            adds_coverage = 0 in covered[span.start : span.end]
            if span.kind in BASE_KINDS or (adds_coverage and span.score >= min_score):
                spans.append(span)
                covered[span.start : span.end] = b"\x01" * (span.end - span.start)
    return sorted(spans, key=lambda span: span.start)


def _redact(text: str, min_score: float) -> str:
    parts, offset = [], 0
    for span in find_spans(text, min_score):
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])


def find_pii_spans(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Return an array of `Span` structs for the full text. Null or empty text has no spans.

    Base kinds use the leftmost non-overlapping matches within each kind. A match that fails
    validation is discarded, and its substrings are not retried as that kind.
    """
    return map_texts(text, partial(find_spans, min_score=min_score), SPANS_TYPE)


def redact_pii(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Replace each PII span with ``[KIND]``, merging overlaps. Null becomes an empty string."""
    return map_texts(text, partial(_redact, min_score=min_score), "string")


pickle_module_by_value(__name__)
