"""Test evaluation curves against hand-computed values across different slice boundaries."""

from __future__ import annotations

import pytest

from cohortwise.functions.sql import create_small_df
from cohortwise.operators import evaluation, ordering
from tests.helpers import assert_same_rows, collect_rows

# Labels by descending score (0.9 to 0.1): 3 positives, 3 negatives, 1 positive, 2 negatives.
OUTCOMES = [1, 1, 1, 0, 0, 0, 1, 0, 0]


@pytest.fixture
def scores(spark):
    rows = [(label, (9 - rank) / 10) for rank, label in enumerate(OUTCOMES)]
    return create_small_df(spark, rows, "y_true int, probability double")


@pytest.mark.parametrize(
    "cuts", [[], [0.85], [0.75], [0.45, 0.55], [0.15], [n / 20 for n in range(1, 20)]]
)
def test_curves_drop_collinear_points(scores, monkeypatch, cuts):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 1 if cuts else 100)
    monkeypatch.setattr(ordering, "_cut_points", lambda *_: cuts)
    ranking = evaluation.Ranking(scores)
    assert [row[:4] for row in sorted(ranking.roc_curve().collect())] == [
        (0, None, 0, 0),
        (1, 0.9, 0, 1),
        (2, 0.7, 0, 3),
        (3, 0.4, 3, 3),
        (4, 0.3, 3, 4),
        (5, 0.1, 5, 4),
    ]
    assert sorted(ranking.precision_recall_curve().collect()) == [
        (0, 0.1, 4 / 9, 1.0),
        (1, 0.3, 4 / 7, 1.0),
        (2, 0.4, 0.5, 0.75),
        (3, 0.7, 1.0, 0.75),
        (4, 0.8, 1.0, 0.5),
        (5, 0.9, 1.0, 0.25),
        (6, None, 1.0, 0.0),
    ]


def test_net_benefit_matches_hand_computed_values(scores):
    result_df = evaluation.net_benefit(
        evaluation.threshold_table(scores, thresholds=[0.25, 0.75])
    )
    low_threshold_row, high_threshold_row = sorted(result_df.collect())
    assert tuple(low_threshold_row) == pytest.approx(
        (0.25, 1 / 3, 3 / 9, 7 / 27, 2 / 27)
    )
    assert tuple(high_threshold_row) == pytest.approx((0.75, 3, 2 / 9, -11 / 9, 2 / 9))


@pytest.mark.parametrize("rows_per_slice", [7, 100])
def test_metrics_by_flag_use_a_single_sort(spark, monkeypatch, rows_per_slice):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", rows_per_slice)
    scores = spark.range(300).selectExpr(
        "id % 3 AS model",
        "id % 17 / 16 AS probability",
        "int(id % 7 < 3) AS y_true",
        "1 + id % 4 AS copies",
        "CASE id % 3 WHEN 0 THEN id % 11 = 0 WHEN 1 THEN id % 7 = 0 END AS seen",
    )
    exploded_df = scores.selectExpr("*", "explode(array(0, if(seen, 1, 2))) AS part")
    expected = collect_rows(
        evaluation.Ranking(exploded_df, ["model", "part"], "copies").metrics()
    )
    row_counts, original_fn = [], ordering.slice_count
    monkeypatch.setattr(
        ordering,
        "slice_count",
        lambda df, n: row_counts.append(n) or original_fn(df, n),
    )
    assert_same_rows(
        evaluation.compute_metrics_by_flag(scores, ["model"], "seen", "copies"),
        expected,
    )
    assert len(expected) == 8 and row_counts == [3 * 17]
