from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import pytest

from cohortwise.functions.sql import create_small_df
from cohortwise.llm import jobs
from cohortwise.llm.decontamination import drop_contaminated, find_contamination
from cohortwise.llm.sieve import WindowRule
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    document,
    documents,
    edge_case_documents,
    prose,
    with_clashing_columns,
)

BENCHMARK_ITEM_WORDS = prose(1, 30).split()


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


def reference_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_hits(text: str | None, items, rule: WindowRule) -> tuple:
    """Compare each benchmark window with every text window that shares a word with the item."""
    words = reference_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in ((item_id, reference_words(item)) for item_id, item in items):
        size = min(len(item), rule.window_words)
        shingle_size = min(size, rule.shingle_words)
        vocab = set(item)
        positions = {
            i - offset
            for i, w in enumerate(words)
            if w in vocab
            for offset in range(size)
        }
        for window in (
            item[start : start + size] for start in range(len(item) - size + 1)
        ):
            for pos in (pos for pos in positions if 0 <= pos <= len(words) - size):
                word_matches = [a == b for a, b in zip(window, words[pos : pos + size])]
                shingle_matches = [
                    all(word_matches[i : i + shingle_size])
                    for i in range(size - shingle_size + 1)
                ]
                if sum(shingle_matches) >= rule.containment * len(shingle_matches):
                    hit_positions.update(range(pos, pos + size))
                    item_ids.update([] if item_id is None else [str(item_id)])
    return len(words), tuple(sorted(hit_positions)), tuple(sorted(item_ids))


def assert_matches_reference(spark, rows, items, rule: WindowRule) -> None:
    docs, items_df = map(
        with_clashing_columns, (documents(spark, rows), benchmark(spark, items))
    )
    result = find_contamination(docs, items_df, rule).collect()
    expected = Counter((row[0], *reference_hits(row[1], items, rule)) for row in rows)
    actual = (
        (row.doc_id, row.n_words, (*row.hit_words,), (*row.item_ids,)) for row in result
    )
    assert Counter(actual) == expected
    assert 0 < sum(row.contaminated for row in result) < len(rows)


def test_job_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'"
            )
        expected = (
            connection.sql(jobs.BENCHMARK_CONTAMINATION_SQL)
            .to_arrow_table()
            .to_pylist()
        )
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(jobs.benchmark_contamination(spark, medium_dir), expected)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item_text = " ".join(BENCHMARK_ITEM_WORDS)
    items = [
        (10, item_text),
        (9, item_text),
        (9, item_text),
        (3, "ONE!"),
        (4, "日本語"),
        (5, "?!"),
        (6, None),
    ]
    items += [(None, "nameless little item"), (7, "abcdefghij klm")]
    texts = [
        "-".join(BENCHMARK_ITEM_WORDS[:13]).upper(),
        " ".join(BENCHMARK_ITEM_WORDS[:12]),
        " ".join(BENCHMARK_ITEM_WORDS[12:]),
        f"{item_text} {item_text} x {' '.join(BENCHMARK_ITEM_WORDS[3:17])}",
        "a nameless, little item",
        "abcdefghiX klm",
    ]
    rows = edge_case_documents() + [document(*row) for row in enumerate(texts)]
    assert_matches_reference(spark, rows + rows[-3:], items, WindowRule())


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rows = [
        document(n, f"{prose(n, n - 13)} {' '.join(BENCHMARK_ITEM_WORDS[:13])}")
        for n in (260, 261)
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, rows[0], document(None, None)])
    )
    clean_df = drop_contaminated(
        docs, benchmark(spark, [(1, " ".join(BENCHMARK_ITEM_WORDS))])
    )
    assert clean_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in collect_rows(clean_df)) == {261: 1, None: 1}


def test_handles_empty_tables(spark):
    actual = find_contamination(
        documents(spark, [document(1, "a b")]), benchmark(spark, [])
    )
    assert actual.select("n_words", "n_hit", "contaminated").collect() == [
        (2, 0, False)
    ]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
