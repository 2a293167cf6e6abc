"""Tests for PII handling. All addresses, numbers and passwords are fake or published examples."""

from __future__ import annotations

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwise.llm import jobs, pii
from tests.llm.corpus import (
    document,
    documents,
    edge_case_documents,
    with_clashing_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char in "0123456789"]
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_base_spans(text: str) -> list[tuple]:
    matches = [
        (k, m)
        for k, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    return sorted(
        ((k, *m.span()) for k, m in matches if holds(k, m[0])), key=lambda span: span[1]
    )


def find_pii(text: str) -> list[tuple[str, str]]:
    return [(span.kind, text[span.start : span.end]) for span in pii.find_spans(text)]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.-+ ()😀0", "b.c", "@x.y", "1.2", "256", "4111", "1111" * 3]
        )
    )
)
def test_base_spans_match_reference_patterns(parts):
    text = "".join(parts)
    base_spans = [
        span[:3] for span in pii.find_spans(text) if span.kind in pii.BASE_KINDS
    ]
    assert base_spans == reference_base_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "pay GB82 WEST 1234 5698 7654 32 now",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("pay GB83 WEST 1234 5698 7654 32 now", []),
        ("BE68 5390 0754 7034 EUR", [("iban", "BE68 5390 0754 7034")]),
        ("card 4111 1111 1111 1112", []),
        ("Visa 4111 1111 1111 1111 12 29", [("embedded_card", "4111 1111 1111 1111")]),
        ("rows 4111 1111 1111 1111 12 29", []),
        ("SSN 078-05-1120", [("ssn", "078-05-1120")]),
        ("see 078-05-1120", []),
        ("SSN 000-05-1120", []),
        ("call (202) 555-0147", [("local_phone", "(202) 555-0147")]),
        ("call about order 202-555-0147", []),
        ("call +1 202 555 0147", [("phone", "+1 202 555 0147")]),
        ("from 2001:db8::8a2e:7334 at 12:30:45", [("ipv6", "2001:db8::8a2e:7334")]),
        ('password = "made4testing"', [("password", "made4testing")]),
        ('colour = "made4testing"', []),
    ],
)
def test_detection_uses_checksums_and_context(text, expected):
    assert find_pii(text) == expected


def test_context_adjusts_score_without_dropping_base_span():
    scores = [
        pii.find_spans(f"{word} 10.2.0.1")[0].score
        for word in ("version", "at", "server")
    ]
    assert scores[0] < pii.MIN_SCORE < scores[1] < scores[2]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "+1(", "a@", "@a.a", "a:", "AB12", "=a1"]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.perf_counter()
    pii.find_spans(unit * 100_000 + "@1.1.1.1")
    assert time.perf_counter() - start_time < 5


def test_redaction_handles_edge_case_rows(spark):
    rows = [
        *edge_case_documents(),
        document(1, "😀 jo@10.0.0.1.example.org, +1 202 555 0147."),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    pii_columns = pii.redact_pii("text"), pii.find_pii_spans("text")
    actual = docs.select("doc_id", "text", *pii_columns).collect()
    assert len(actual) == len(rows)
    for doc_id, text, redacted, spans in actual:
        assert redacted == ("😀 [EMAIL], [PHONE]." if doc_id == 1 else text or "")
        assert [span.start for span in spans] == ([2, 5, 27] if doc_id == 1 else [])
    assert docs.limit(0).select(pii.find_pii_spans("text")).collect() == []
