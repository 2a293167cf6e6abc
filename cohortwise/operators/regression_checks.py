"""Diagnostics for two regression assumptions: linearity across ordinal bands and independent rows.

Both take materialized feature vectors with class counts and feature columns, and scan them twice.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from cohortwise.functions.distributions import chi_square_p_value
from cohortwise.functions.estimates import (
    DEFAULT_LEVEL,
    logistic_probability,
    odds_ratio_interval,
)
from cohortwise.functions.matrices import cross_products
from cohortwise.functions.sql import all_of, derive, literal, is_in, create_small_df
from cohortwise.operators.cells import aggregate_by_variable
from cohortwise.operators.regression import (
    BASELINE,
    Regression,
    fit_regressions,
    term_expressions,
)
from cohortwise.operators.variants import FULL
from cohortwise.questionnaire import ORDINAL, Questionnaire


def _indicator_name(feature: str, code: int) -> str:
    return f"{feature}_is_{code}"


def _observed_bands(
    df: DataFrame, features: Sequence[str]
) -> list[tuple[str, int, int, bool]]:
    """Collect each band's feature, code and response count, and whether it has both classes."""
    has_both_classes = "sum(negatives) > 0 AND sum(positives) > 0"
    bands_df = aggregate_by_variable(
        df, features, ["value"], n="sum(negatives + positives)", mixed=has_both_classes
    )
    return sorted(
        (name, int(code), n, has_both_classes)
        for name, code, n, has_both_classes in bands_df.collect()
    )


def _band_estimates(
    model: Regression, feature: str, codes: Sequence[int]
) -> Iterator[tuple]:
    """Yield band effects relative to the lowest, their linear fit and a Wald test of linearity."""
    base_code, *other_codes = codes
    indices = [
        model.terms.index(_indicator_name(feature, code)) for code in other_codes
    ]
    effects = model.coefficients[indices]
    std_errors = model.std_errors[indices]
    precision = np.linalg.inv(model.covariance[np.ix_(indices, indices)])
    offsets = np.array(other_codes) - base_code
    trend = offsets * (offsets @ precision @ effects) / (offsets @ precision @ offsets)
    wald_stat = (
        (effects - trend) @ precision @ (effects - trend)
        if len(other_codes) > 1
        else None
    )
    for code, *stats in zip(other_codes, effects, std_errors, np.exp(trend)):
        yield feature, code, base_code, *stats, wald_stat, len(other_codes) - 1


def band_odds_ratios(
    df: DataFrame, survey: Questionnaire, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Estimate the adjusted odds ratio of each ordinal band, treating bands as categorical.

    ``linear_odds_ratio`` assumes a linear trend in log-odds across bands, and a small
    ``nonlinearity_p_value`` indicates a departure from that trend. A single-class band has no
    finite estimate and provides no information about the other terms. Its ``n`` responses are
    excluded from the fit, and its row has null estimates and ``status`` set to ``single_class``.
    """
    observed = _observed_bands(df, survey.of_kind(ORDINAL))
    bands = {
        name: [
            code
            for feature, code, _, has_both_classes in observed
            if has_both_classes and feature == name
        ]
        for name in survey.of_kind(ORDINAL)
    }
    bands_df = create_small_df(
        df.sparkSession,
        (
            (name, code, n, "estimated" if has_both_classes else "single_class")
            for name, code, n, has_both_classes in observed
            if [code] != bands[name][:1]
        ),
        "feature string, code int, n bigint, status string",
    )
    indicators = {
        _indicator_name(name, code): f"{name} = {code}"
        for name, codes in bands.items()
        for code in codes[1:]
    }
    estimable_df = df.filter(
        all_of(is_in(name, codes) for name, codes in bands.items())
    )
    terms = [*(name for name in survey.feature_names if name not in bands), *indicators]
    models = fit_regressions(
        derive(estimable_df, **indicators), survey.target, terms, [FULL]
    )
    estimates_df = create_small_df(
        df.sparkSession,
        (
            estimate
            for name, codes in bands.items()
            if len(codes) > 1
            for estimate in _band_estimates(models[FULL, BASELINE], name, codes)
        ),
        "feature string, code int, base_code int, log_odds double, std_error double, "
        "linear_odds_ratio double, nonlinearity_chi_square double, nonlinearity_dof int",
    )
    return derive(
        bands_df.join(estimates_df, ["feature", "code"], "left"),
        nonlinearity_p_value=chi_square_p_value(
            "nonlinearity_chi_square", "nonlinearity_dof"
        ),
        odds_ratio="exp(log_odds)",
        **odds_ratio_interval("log_odds", "std_error", level),
    )


def with_cluster_robust_covariance(model: Regression, df: DataFrame) -> Regression:
    """Return the uncentred ``model`` with a covariance robust to correlation within profiles.

    Uses the sandwich estimator of Liang and Zeger (1986), with one cluster per profile.
    """
    terms = term_expressions(model.features, model.interactions)
    fitted_df = derive(
        df, fitted=logistic_probability(terms, map(literal, model.coefficients))
    )
    squared_residuals = "pow(positives * (1 - fitted), 2) + pow(negatives * fitted, 2)"
    score_covariance = cross_products(fitted_df, ["1", *terms], squared_residuals)
    return replace(
        model, covariance=model.covariance @ score_covariance @ model.covariance
    )
