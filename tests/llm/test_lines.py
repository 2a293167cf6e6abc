"""Tests for line deduplication. All footers, bylines and log lines are synthetic."""

from __future__ import annotations

from collections import Counter

from cohortwise.llm import jobs
from cohortwise.llm.lines import (
    TemplatePolicy,
    drop_recurring_lines,
    clean_recurring_lines,
)
from tests.llm.corpus import (
    document,
    documents,
    edge_case_documents,
    prose,
    with_clashing_columns,
)


def run_line_dedup(spark, texts, policy=TemplatePolicy()) -> list[str]:
    docs = documents(spark, [document(*row) for row in enumerate(texts)])
    return [row.text for row in sorted(drop_recurring_lines(docs, policy).collect())]


def test_line_frequency_threshold_counts_distinct_texts(spark):
    texts = [
        f"{prose(n, 9)}\nin five texts" + "\nin four texts" * 3 * (n > 0)
        for n in range(5)
    ]
    duplicates = [texts[1], *["only in copies\nof one text"] * 8]
    expected = [text.replace("\nin five texts", "") for text in texts + duplicates]
    assert run_line_dedup(spark, texts + duplicates) == expected


def test_keeps_long_passage_only_in_first_document(spark):
    long_passage = prose(1, 51)
    short_passage = prose(2, 50)
    texts = [f"{word}\n{long_passage}\n{short_passage}" for word in ("first", "second")]
    texts.append(f"{long_passage}\nthird\n{short_passage}")
    assert run_line_dedup(spark, texts) == [
        texts[0],
        "second",
        f"third\n{short_passage}",
    ]


def test_keep_first_preserves_first_document_and_drops_emptied_documents(spark):
    rows = [document(n, f"Visitor number {n or 0}\n ") for n in (4, 3, None)] + [
        document(9, None)
    ]
    docs = with_clashing_columns(documents(spark, rows))
    clean_df = clean_recurring_lines(
        docs, TemplatePolicy(min_documents=3, keep_first=True)
    )
    assert clean_df.dtypes == docs.dtypes
    assert sorted(row[:5] for row in clean_df.collect()) == [rows[1], rows[3]]


def test_leaves_edge_case_rows_unchanged(spark):
    with_footers = [
        document(n, f"own{'x' * n}" + "\nfooter" * (1 if n else 50_000))
        for n in range(5)
    ]
    docs = with_clashing_columns(documents(spark, edge_case_documents() + with_footers))
    actual = drop_recurring_lines(docs.selectExpr("*", "'mine' AS N_Lines")).collect()
    without_footers = [document(n, f"own{'x' * n}") for n in range(5)]
    assert Counter(row[:5] for row in actual) == Counter(
        edge_case_documents() + without_footers
    )
    assert {row.line for row in actual} == {"mine"}
    assert {row.n_lines for row in actual if not row.text} == {0, 1}


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []
