"""Tests for quality filtering. All low-quality texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortwise.llm import jobs, quality
from cohortwise.llm.quality import QualityPolicy, Rule
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    document,
    documents,
    edge_case_documents,
    prose,
    with_clashing_columns,
)


def reference_counts(doc_id: int | None, text: str | None) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        pos + i
        for pos, gram in enumerate(trigrams)
        if counts[gram] > 1
        for i in range(3)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 2 * len(repeated) > len(words),
    }


def test_edge_case_counts_match_reference(spark):
    rng = random.Random(0)
    parts = ["a", "b", "é#", "😀", " ", " ", "\n", "\n", "\r", "\u00a0", "\x85"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 300))) for _ in range(150)]
    texts += ["a a a", "a a a a", "spam " * 100_000, prose(1, 49), prose(1, 50)]
    texts += [prose(1, n_words) + " x" * 30 for n_words in (29, 30)]
    rows = edge_case_documents() + [document(*row) for row in enumerate(texts)]
    expected = [reference_counts(*row[:2]) for row in rows]
    actual = quality.assess_quality(with_clashing_columns(documents(spark, rows)))
    assert_same_rows(actual.select(*expected[0]), expected)


def test_merged_batch_sketches_match_full_dataset_quartiles(spark):
    policy = QualityPolicy(
        rules=[Rule("x", "x", 0.0, also_too_low=True)], fence_spreads=0.0
    )
    df = spark.range(4000).selectExpr(
        "array('en', 'web') AS text_group", "id * id AS x"
    )
    low_sketch, high_sketch = (
        quality.build_quantile_sketches(df.filter(predicate), policy)
        for predicate in ("x < 900", "x >= 900")
    )
    merged = quality.fences(low_sketch.unionByName(high_sketch), policy).collect()
    assert (
        merged
        == quality.fences(quality.build_quantile_sketches(df, policy), policy).collect()
    )
    exact_quartiles = np.quantile(
        np.arange(4000) ** 2, [0.25, 0.75], method="inverted_cdf"
    )
    assert merged[0].fences[0][1:] == pytest.approx(
        exact_quartiles, rel=quality.RELATIVE_ERROR
    )


@pytest.mark.parametrize("rows", [[], [document(1, "too short")]])
def test_handles_insufficient_data_for_thresholds(spark, rows):
    assert [
        row.kept for row in quality.assess_quality(documents(spark, rows)).collect()
    ] == [False for _ in rows]
