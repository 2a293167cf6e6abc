"""Check distributed logistic regression against an in-memory reference implementation."""

from __future__ import annotations

import math
import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from cohortwise.operators import logit
from cohortwise.questionnaire import HEALTH_SURVEY, ORDINAL
from tests import helpers
from tests.helpers import FEATURES, TARGET, reference_logit

Z_CRITICAL_95 = 1.959963984540054
TERMS = ["const", *FEATURES, "bmi:age"]


def fit_centred_logit(df: pd.DataFrame, terms: list[str]):
    centred = df.assign(bmi=df.bmi - df.bmi.mean(), age=df.age - df.age.mean())
    centred["bmi:age"] = centred.bmi * centred.age
    return reference_logit(centred[terms[1:]], df[TARGET])


def compute_wald_statistics(coefficient: float, std_error: float) -> dict:
    p_value = math.erfc(abs(coefficient / std_error) / math.sqrt(2))
    return dict(
        odds_ratio=math.exp(coefficient),
        ci_lower=math.exp(coefficient - Z_CRITICAL_95 * std_error),
        ci_upper=math.exp(coefficient + Z_CRITICAL_95 * std_error),
        p_value=p_value if p_value >= 1e-300 else 0.0,
    )


def compute_banded_estimates(df: pd.DataFrame) -> list[dict]:
    """Fit dummy-encoded ordinal features and test linearity as equality of adjacent slopes."""
    ordinals = HEALTH_SURVEY.of_kind(ORDINAL)
    design = pd.get_dummies(
        df[FEATURES], columns=ordinals, drop_first=True, dtype=float
    )
    beta, covariance, _ = reference_logit(design, df[TARGET])
    estimates = []
    for feature in ordinals:
        codes = np.unique(df[feature])
        indices = [
            1 + design.columns.get_loc(f"{feature}_{code}") for code in codes[1:]
        ]
        slopes = np.diff(np.eye(len(codes))[:, 1:], axis=0) / np.diff(codes)[:, None]
        contrasts = np.diff(slopes, axis=0)
        contrast_values = contrasts @ beta[indices]
        contrast_cov = contrasts @ covariance[np.ix_(indices, indices)] @ contrasts.T
        statistic = contrast_values @ np.linalg.solve(contrast_cov, contrast_values)
        for code, index in zip(codes[1:], indices):
            wald_stats = compute_wald_statistics(
                beta[index], math.sqrt(covariance[index, index])
            )
            estimates.append(
                dict(feature=feature, code=int(code), base_code=int(codes[0]))
                | dict(n=(df[feature] == code).sum(), status="estimated")
                | {
                    name: wald_stats[name]
                    for name in ("odds_ratio", "ci_lower", "ci_upper")
                }
                | dict(
                    nonlinearity_chi_square=statistic, nonlinearity_dof=len(contrasts)
                )
                | dict(
                    nonlinearity_p_value=helpers.chi_square_tail(
                        statistic, len(contrasts)
                    )
                )
            )
    return estimates


def test_block_compression_is_lossless_and_uses_one_byte_per_code():
    block = np.random.default_rng(1).integers(256, size=(6, 5000)).astype(float)
    assert len(logit._compress_block(block)) < 1.1 * block.size
    for column, edge_value in enumerate([255, 256, -1, 0.5, np.nan, np.inf]):
        block[column, 7] = edge_value
        for subset in (block, block[1:]):
            assert np.array_equal(
                logit._decompress_block(logit._compress_block(subset)),
                subset,
                equal_nan=True,
            )
