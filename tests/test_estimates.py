"""Tests that sketches and bootstrap intervals stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cohortwise.operators.evaluation import Ranking
from cohortwise.operators.sketches import sketch_ranking_metrics
from cohortwise.plans import evaluation, quality
from tests.helpers import collect_pandas


def test_ranking_sketch_handles_clustered_scores_and_rare_positives(spark):
    scores_df = spark.range(150_000).selectExpr(
        "id % 3 AS model",
        "int(rand(1) < if(model = 0, 0.002, 0.3)) AS y_true",
        "randn(2) + if(model = 0, 3, 1) * y_true AS signal",
        "if(model = 2, round(1 / (1 + exp(-signal)), 3), 0.5 + 1e-9 * signal) AS probability",
    )
    approx = collect_pandas(sketch_ranking_metrics(scores_df, ["model"]), "model")
    exact = collect_pandas(Ranking(scores_df, ["model"]).metrics(), "model")
    assert (approx.approx_roc_auc - exact.roc_auc).abs().max() < 0.001
    assert (approx.approx_pr_auc - exact.pr_auc).abs().max() < 0.005


def compute_bootstrap_metrics(
    scores: pd.DataFrame, num_resamples: int = 1500
) -> pd.DataFrame:
    indices = np.random.default_rng(0).integers(
        len(scores), size=(num_resamples, len(scores))
    )
    y = scores.y_true.to_numpy()[indices]
    p = scores.probability.to_numpy()[indices]
    positives = y.sum(axis=1)
    ranks = pd.DataFrame(p).rank(axis=1).to_numpy()
    return pd.DataFrame(
        dict(
            roc_auc=(
                ((ranks * y).sum(axis=1) / positives - (positives + 1) / 2)
                / (1 - y).sum(axis=1)
            ),
            brier_score=((p - y) ** 2).mean(axis=1),
            accuracy=((p >= 0.5) == y).mean(axis=1),
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.approx_distinct_profiles,
        evaluation.approx_ranking_metrics,
        evaluation.bootstrap_metric_intervals,
    ],
)
def test_estimates_are_empty_without_valid_rows(spark, barren_dir, query):
    assert not query(spark, barren_dir).collect()


def test_ranking_sketch_is_independent_of_row_order(spark):
    scores_df = spark.range(200_000).selectExpr(
        "1 AS model",
        "pow(pmod(xxhash64(id), 1000003) / 1000003, 40) AS probability",
        "int(pmod(xxhash64(id, 1), 1000003) < pmod(xxhash64(id), 1000003)) AS y_true",
    )
    first, second = (
        sketch_ranking_metrics(df, ["model"])
        for df in (scores_df, scores_df.repartition(7))
    )
    assert first.collect() == second.collect()
