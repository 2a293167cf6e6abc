"""Tests for full physical plans, including the parts that checkpointing would otherwise hide."""

from __future__ import annotations

import re

import pytest

from cohortwise.llm import jobs


@pytest.fixture
def plans_of(spark, small_dir, monkeypatch, capsys):
    """Return a function that captures the plans of a job's checkpoints, then of its result."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )

    def explain(job) -> str:
        job(spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job", [jobs.line_template_dedup, jobs.adaptive_quality_rules, jobs.formatted_chats]
)
def test_expression_only_operators_avoid_python_udfs(plans_of, job):
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans_of(job))


@pytest.mark.parametrize("job", [jobs.simhash_near_dedup, jobs.benchmark_contamination])
def test_matching_operators_scan_corpus_once_and_use_equi_joins(plans_of, job):
    plans = plans_of(job)
    assert len(re.findall(r"FileScan parquet \[doc_id#\d+L,text#\d+\]", plans)) == 1
    assert not re.search("Cartesian|NestedLoop", plans)
