"""Assertion helpers and simple, unoptimized reference implementations for checking results."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from functools import cache
from statistics import NormalDist

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from cohortwise.operators.classifiers import TreeSettings
from cohortwise.questionnaire import HEALTH_SURVEY

FEATURES = HEALTH_SURVEY.feature_names
ANSWERS = HEALTH_SURVEY.answer_names
TARGET = HEALTH_SURVEY.target
SMALL_TREE_SETTINGS = TreeSettings(
    forest_trees=12, forest_depth=5, boosting_trees=6, learning_rate=0.3
)
# Minimum ROC AUC that a model must reach on a survey with fewer than 10,000 profiles.
MIN_SMALL_TABLE_AUC = 0.6


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_pandas(df: DataFrame, *index: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf.set_index(list(index), verify_integrity=True).sort_index() if index else pdf
    )


def _to_python_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value.item() if isinstance(value, np.generic) else value


def _to_approx(value, rel: float):
    if isinstance(value, float):
        return pytest.approx(value, rel=rel, abs=min(rel / 1000, 1e-11), nan_ok=True)
    return value


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], rel: float = 1e-9
):
    """Assert that rows match in any order, comparing floats with relative tolerance ``rel``."""
    sides = [
        [{name: _to_python_value(value) for name, value in row.items()} for row in side]
        for side in (
            collect_rows(actual) if isinstance(actual, DataFrame) else actual,
            expected,
        )
    ]
    assert len(sides[0]) == len(sides[1])
    if not expected:
        return
    float_cols = {
        k
        for side in sides
        for row in side
        for k, v in row.items()
        if isinstance(v, float)
    }
    columns = sorted(sides[0][0], key=lambda name: name in float_cols)

    def sort_key(row: dict) -> list[tuple]:
        return [(row.get(name) is None, row.get(name)) for name in columns]

    for actual_row, expected_row in zip(
        *(sorted(side, key=sort_key) for side in sides)
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: _to_approx(value, rel) for name, value in expected_row.items()
            }
        # Use no absolute tolerance, so tiny p-values must match in their leading digits.
        for name in ("p_value", "lr_p_value"):
            if expected_row.get(name):
                assert actual_row[name] == pytest.approx(
                    expected_row[name], rel=1e-4, abs=0
                )


def is_valid_answer(name: str, value: float | None) -> bool:
    if value is None or not math.isfinite(value):
        return False
    if name == "bmi":
        return value > 0
    return value in (HEALTH_SURVEY[name].allowed or range(31))


def reference_roc_auc(y, p) -> float:
    """Return the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    y, p = np.asarray(y), np.asarray(p)
    return float((np.sign(p[y == 1][:, None] - p[y == 0]).mean() + 1) / 2)


def reference_average_precision(y, p) -> float:
    y, p = np.asarray(y), np.asarray(p)
    return float(np.mean([y[p >= score].mean() for score in p[y == 1]]))


def reference_metrics(y, p, threshold: float = 0.5) -> dict:
    y, p = np.asarray(y), np.asarray(p)
    tn, fp, fn, tp = np.bincount(
        (2 * y + (p >= threshold)).astype(int), minlength=4
    ).tolist()
    return {
        "accuracy": (tp + tn) / len(y),
        "precision": tp / max(tp + fp, 1),
        "recall": tp / (tp + fn),
        "specificity": tn / (tn + fp),
        "f1": 2 * tp / (2 * tp + fp + fn),
        "roc_auc": reference_roc_auc(y, p),
        "pr_auc": reference_average_precision(y, p),
        "brier_score": float(((p - y) ** 2).mean()),
        "true_negatives": tn,
        "false_positives": fp,
        "false_negatives": fn,
        "true_positives": tp,
    }


def reference_logit(features, y, weights=1.0, penalty: float = 0.0):
    """Return coefficients (intercept first), covariance and log-likelihood via Newton-Raphson."""
    design = np.c_[np.ones(len(y)), features]
    y = np.asarray(y)
    ridge = np.diag([0.0] + [penalty] * (design.shape[1] - 1))
    beta = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        covariance = np.linalg.inv(
            (design.T * (weights * p * (1 - p))) @ design + ridge
        )
        beta = beta + covariance @ (design.T @ (weights * (y - p)) - ridge @ beta)
    return beta, covariance, float(np.log(np.where(y == 1, p, 1 - p)).sum())


def reference_classifier(train: pd.DataFrame, balanced: bool = False):
    """Fit L2 logistic regression on standardized features and return its prediction function."""
    means = train[FEATURES].mean()
    scales = train[FEATURES].std(ddof=0).replace(0, 1)
    y = train[TARGET].to_numpy()
    weights = 0.5 / np.where(y == 1, y.mean(), 1 - y.mean()) if balanced else 1.0
    beta = reference_logit((train[FEATURES] - means) / scales, y, weights, penalty=1.0)[
        0
    ]

    def predict(pdf: pd.DataFrame) -> np.ndarray:
        standardized = ((pdf[FEATURES] - means) / scales).to_numpy()
        return 1 / (1 + np.exp(-beta[0] - standardized @ beta[1:]))

    predict.terms = list(
        zip(["const", *FEATURES], [None, *means], [None, *scales], beta)
    )
    return predict


def chi_square_tail(x: float, dof: int) -> float:
    """Return the closed-form chi-square survival function for integer degrees of freedom."""
    tail = math.erfc(math.sqrt(x / 2)) if dof % 2 else 0.0
    for power in np.arange(dof % 2 / 2, dof / 2 - 0.25):
        # Split exp(-x / 2) into two factors, since it underflows before the full term does.
        tail += (
            (x / 2) ** power
            * math.exp(-x / 4)
            * math.exp(-x / 4 - math.lgamma(power + 1))
        )
    return float(tail) if tail >= 1e-300 else 0.0


def f_tail(f: float, dfn: float, dfd: float) -> float:
    """Return the F survival function by numerically integrating over the log of the statistic."""
    grid = np.linspace(0, 1, 200_001)
    log_ratio = math.log(dfn * f / dfd) + 80 * grid**3
    log_beta = (
        math.lgamma(dfn / 2) + math.lgamma(dfd / 2) - math.lgamma((dfn + dfd) / 2)
    )
    log_kernel = dfn / 2 * log_ratio - (dfn + dfd) / 2 * np.logaddexp(0, log_ratio)
    log_density = log_kernel - log_beta
    tail = float(np.trapezoid(np.exp(log_density) * 240 * grid**2, grid))
    return tail if tail >= 1e-300 else 0.0


@cache
def t_critical(dof: float, level: float = 0.95) -> float:
    """Return the two-sided t critical value using Newton's method.

    The derivative of the tail probability is approximated with the normal density.
    """
    t = 2.0
    for _ in range(12):
        t += (f_tail(t * t, 1, dof) - (1 - level)) / (2 * NormalDist().pdf(t))
    return t
