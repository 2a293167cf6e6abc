"""Tests that lookup join strategies match a plain join with little shuffling or replication."""

from __future__ import annotations

import pytest

from cohortwise.operators import joins
from cohortwise.workspace import shuffle_partitions


@pytest.fixture
def rows(spark):
    """Return rows with a skewed join key: a third are 0, a tenth null and the rest unique."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 30 NOT IN (1, 2, 4) THEN id END AS key"
    )
    return spark.range(30_000).selectExpr("id", key_expr)


@pytest.fixture
def facts(spark):
    return spark.range(0, 40_000, 50).selectExpr("id AS key", "-id AS fact")


def test_bloom_filter_has_few_false_positives_and_no_false_negatives(rows, facts):
    candidate_df, unmatched_df = joins.split_by_bloom_filter(
        rows.filter("key IS NOT NULL"), facts, ["key"]
    )
    assert candidate_df.join(facts, "key", "left_anti").count() < 10
    assert unmatched_df.join(facts, "key").isEmpty()


def test_salt_count_is_proportional_to_key_frequency(spark, rows):
    salt_counts = dict(
        rows.selectExpr("key", joins.salts_per_key(rows, ["key"])).collect()
    )
    total_salts = joins.SALTS_PER_PARTITION * shuffle_partitions(spark)
    hot_key_salts = {key: count for key, count in salt_counts.items() if count > 1}
    assert hot_key_salts == pytest.approx(
        {0: total_salts / 3, None: total_salts / 10}, abs=1
    )
