"""Check recalibration and paired AUC tests against in-memory reference implementations."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pandas as pd
import pytest

from cohortwise.operators import ordering
from cohortwise.operators.paired_areas import compare_areas
from cohortwise.plans import score_comparisons
from tests import made_up
from tests.helpers import collect_pandas


def fit_reference_isotonic(scores: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    counts_by_score = scores.groupby("probability").y_true.agg(["sum", "size"])
    blocks = []
    for positives, size in counts_by_score.to_numpy():
        blocks.append(np.array([positives, size, 1]))
        while (
            len(blocks) > 1
            and blocks[-2][0] * blocks[-1][1] > blocks[-1][0] * blocks[-2][1]
        ):
            blocks.append(blocks.pop() + blocks.pop())
    positives, sizes, widths = np.array(blocks).T
    return counts_by_score.index.to_numpy(), np.repeat(positives / sizes, widths)


def test_recalibration_matches_hand_computed_values(spark, tmp_path):
    train_rows = [(0, 0, 0.2), (5, 1, 0.4), (10, 0, 0.6), (15, 1, 0.8)]
    eval_rows = [(1, 1, 0.1), (6, 1, 0.3), (-4, 1, 0.5), (11, 1, 0.9)]
    rows = [(1, *row, made_up.START) for row in train_rows + eval_rows] + [
        (2, 3, 1, 0.5, made_up.START)
    ]
    data_dir = made_up.write_tables(tmp_path, holdout_scores=rows)
    result = collect_pandas(
        score_comparisons.recalibrate_scores(spark, data_dir), "response_id"
    )
    calibrated = result.calibrated_probability
    assert np.allclose(calibrated[[1, 6, -4, 11, 0]], [0, 0.25, 0.5, 1, 1])
    assert np.isnan(calibrated[3])


def compute_reference_delong(paired_df: pd.DataFrame) -> dict:
    positives = paired_df[paired_df.y_true == 1]
    negatives = paired_df[paired_df.y_true == 0]
    a, b = (
        (np.sign(positives[name].to_numpy()[:, None] - negatives[name].to_numpy()) + 1)
        / 2
        for name in ("probability_x", "probability_y")
    )
    placements = [(a - b).mean(axis=axis) for axis in (0, 1)]
    auc_diff = (a - b).mean()
    std_error = math.sqrt(sum(p.var(ddof=1) / len(p) for p in placements))
    return (
        dict(negatives=len(negatives), positives=len(positives))
        | dict(
            roc_auc_a=a.mean(),
            roc_auc_b=b.mean(),
            difference=auc_diff,
            std_error=std_error,
        )
        | dict(
            ci_lower=auc_diff - 1.959963984540054 * std_error,
            ci_upper=auc_diff + 1.959963984540054 * std_error,
        )
        | dict(
            p_value=(
                math.erfc(abs(auc_diff) / std_error / math.sqrt(2))
                if std_error
                else None
            )
        )
    )


def test_paired_scores_are_shuffled_once_and_broadcast_joined_to_band_totals(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 500)
    score_exprs = ["id / 5e3 AS probability_a", "abs(sin(id)) AS probability_b"]
    paired_df = spark.range(5_000).selectExpr(
        "id % 3 AS pair", "id % 2 AS y_true", *score_exprs
    )
    compare_areas(paired_df, ["pair"]).explain()
    plan = capsys.readouterr().out
    (join_keys,) = re.findall(r"Join \[(.*?)]", plan)
    assert re.findall(r"(\w+)#", join_keys) == ["pair", "value_band"]
    assert "BroadcastHashJoin" in plan and plan.count("REPARTITION_BY_NUM") == 1
    assert len(re.findall(r"Sort \[.*probability_b", plan)) == 1


def test_identical_rankings_have_zero_std_error_and_null_p_value(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path,
        experiments=[
            (e, "linear", "full_random", None, None, made_up.START) for e in (1, 2)
        ],
        holdout_scores=[
            (e, i, i % 2, i / 9 / e, made_up.START) for e in (1, 2) for i in range(9)
        ],
    )
    [row] = score_comparisons.paired_auc_tests(spark, data_dir).collect()
    assert (row.roc_auc_a, row.difference, row.std_error, row.p_value) == (
        0.5,
        0,
        0,
        None,
    )


def test_results_are_empty_without_valid_scores(spark, barren_dir):
    assert score_comparisons.recalibrate_scores(spark, barren_dir).collect() == []
    assert score_comparisons.paired_auc_tests(spark, barren_dir).collect() == []
