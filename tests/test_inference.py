"""Check hypothesis tests, intervals and distributions against textbook formulas and tables."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from cohortwise.errors import InvalidParameterError
from cohortwise.functions import distributions
from cohortwise.functions.sql import derive, create_small_df
from cohortwise.functions.studentized_range import studentized_range_p_value
from cohortwise.operators import anova, hypothesis
from cohortwise.plans import inference
from tests import made_up
from tests.helpers import (
    TARGET,
    chi_square_tail,
    f_tail,
    collect_pandas,
    collect_rows,
    t_critical,
)

CELL_COUNTS_SCHEMA = "variable string, value double, target int, n bigint"


def chi_square(df: pd.DataFrame, feature: str) -> dict:
    observed = df.groupby([feature, TARGET]).size().unstack(fill_value=0).to_numpy()
    n = int(observed.sum())
    if min(observed.shape) < 2:
        return dict(
            n=n,
            chi_square=None,
            dof=None,
            p_value=None,
            cramers_v=None,
            small_cells=None,
        )
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / n
    statistic = ((observed - expected) ** 2 / expected).sum()
    dof = len(observed) - 1
    return dict(
        n=n,
        chi_square=statistic,
        dof=dof,
        p_value=chi_square_tail(statistic, dof),
        cramers_v=math.sqrt(statistic / n),
        small_cells=(expected < 5).sum(),
    )


def welch(df: pd.DataFrame, feature: str) -> dict:
    a, b = (df.loc[df[TARGET] == y, feature].dropna() for y in (1, 0))
    result = {}
    for y, values in ((1, a), (0, b)):
        skew = ((values - values.mean()) ** 3).mean() / values.std(ddof=0) ** 3
        result |= {f"n_{y}": len(values), f"mean_{y}": values.mean()}
        result |= {f"std_{y}": values.std(), f"skew_{y}": skew}
    mean_diff = a.mean() - b.mean()
    std_error = math.hypot(a.sem(), b.sem())
    dof = std_error**4 / (a.sem() ** 4 / (len(a) - 1) + b.sem() ** 4 / (len(b) - 1))
    margin = t_critical(dof) * std_error
    return result | dict(
        mean_difference=mean_diff,
        t_statistic=mean_diff / std_error,
        dof=dof,
        p_value=f_tail((mean_diff / std_error) ** 2, 1, dof),
        ci_lower=mean_diff - margin,
        ci_upper=mean_diff + margin,
        cohens_d=mean_diff / np.std(np.r_[a - a.mean(), b - b.mean()], ddof=2),
        skew_warning=max(abs(result["skew_1"]), abs(result["skew_0"])) > 1,
    )


def test_undefined_statistics_are_null(spark, tmp_path):
    rows = [
        made_up.make_response(i, bmi=22.1, age=1 + i % 3, **{TARGET: i % 2})
        for i in range(14)
    ]
    data_dir = made_up.write_tables(tmp_path, survey_responses=rows)
    t_test = collect_pandas(inference.welch_tests(spark, data_dir), "feature").loc[
        "bmi"
    ]
    assert (
        t_test[["t_statistic", "dof", "p_value", "ci_lower", "cohens_d", "skew_1"]]
        .isna()
        .all()
    )
    assert t_test.mean_difference == 0 and not t_test.skew_warning
    keys = ("dataset_variant", "feature", "group_name")
    intervals = collect_pandas(inference.mean_intervals(spark, data_dir), *keys).loc[
        "full_clean_v1", "bmi"
    ]
    assert (intervals.ci_lower == intervals.estimate).all() and math.isnan(
        intervals.dof["difference"]
    )
    anova_results = collect_pandas(inference.anova_tests(spark, data_dir))
    assert (
        anova_results[["f_statistic", "p_value", "eta_squared"]].isna().all(axis=None)
    )
    tukey_results = collect_pandas(inference.tukey_posthoc(spark, data_dir))
    assert len(tukey_results) == 9 and tukey_results[
        ["p_adjusted", "reject"]
    ].isna().all(axis=None)
    pairwise_results = collect_pandas(inference.pairwise_welch_tests(spark, data_dir))
    assert len(pairwise_results) == 9 and pairwise_results[
        ["p_adjusted", "reject"]
    ].isna().all(axis=None)
    kruskal_results = collect_pandas(inference.kruskal_wallis_tests(spark, data_dir))
    assert len(kruskal_results) == 15 and kruskal_results[
        ["h_statistic", "p_value"]
    ].isna().all(axis=None)
    chi_square_results = collect_pandas(
        inference.chi_square_tests(spark, data_dir), "feature"
    )
    assert chi_square_results.drop(index="age", columns="n").isna().all(axis=None)


@pytest.mark.parametrize(
    "query, size",
    [
        (inference.chi_square_tests, 18),
        (inference.welch_tests, 3),
        (inference.mean_intervals, 18),
        (inference.anova_tests, 12),
        (inference.tukey_posthoc, 0),
        (inference.pairwise_welch_tests, 0),
        (inference.kruskal_wallis_tests, 0),
        (inference.site_tests_fdr, 0),
    ],
)
def test_planned_analyses_keep_their_rows_without_valid_responses(
    spark, barren_dir, query, size
):
    rows = collect_rows(query(spark, barren_dir))
    assert len(rows) == size
    assert all(row.get("p_value") is None and not row.get("n") for row in rows)


def evaluate_expression(spark, expression: str, schema: str, rows: list) -> list:
    result_df = derive(create_small_df(spark, rows, schema), found=expression)
    return [row.found for row in result_df.collect()]


def test_chi_square_p_value_retains_precision_in_extreme_tails(spark):
    p_value_expr = distributions.chi_square_p_value("x", "dof")
    cases = [
        (253.38900589966215, 1),
        (1300.0, 12),
        (0.0, 3),
        (1400.0, 1),
        (None, 1),
        (math.nan, 1),
    ]
    actual = evaluate_expression(spark, p_value_expr, "x double, dof int", cases)
    expected = [4.738330016816371e-57, chi_square_tail(1300, 12)]
    assert actual[:2] == pytest.approx(expected, rel=1e-12, abs=0)
    assert actual[2:] == [1.0, 0.0, None, None]


def test_t_quantiles_match_reference_table(spark):
    expected = {
        1.0: 12.70620474,
        2.0: 4.30265273,
        10.0: 2.22813885,
        120.0: 1.97993041,
        1e13: 1.959964,
    }
    actual = evaluate_expression(
        spark, distributions.t_critical_value(0.95, "dof"), "dof double", zip(expected)
    )
    assert actual == pytest.approx(list(expected.values()), abs=1e-6)


def studentized_range_sf_three_groups(q: float, dof: int) -> float:
    """Return P(Q > q) for three groups; Q <= q forms a hexagon, so a single integral suffices."""
    angles = np.linspace(0, math.pi / 6, 10_001)
    tail_probabilities = (1 + q * q / (2 * dof * np.cos(angles) ** 2)) ** (-dof / 2)
    return 6 / math.pi * np.trapezoid(tail_probabilities, angles)


def test_studentized_range_matches_closed_forms_and_reference_table(spark):
    expected = {(4.2319, 5, 20): 0.05, (4.6849, 13, 10**9): 0.05}
    for q, dof in product((0.3, 2.0, 3.877, 27.0), (1, 3, 10, 40, 250_000)):
        expected[q, 2, dof] = f_tail(q * q / 2, 1, dof)
        expected[q, 3, dof] = studentized_range_sf_three_groups(q, dof)
    df = create_small_df(spark, expected, "q double, k int, dof bigint")
    actual = [
        row[0]
        for row in df.select(studentized_range_p_value("q", "k", "dof")).collect()
    ]
    assert actual == pytest.approx(list(expected.values()), abs=1e-5)


def test_tukey_matches_anova_for_two_groups(spark):
    df = create_small_df(
        spark, zip([1, 2, 4, 3, 6, 9, 7], [1, 1, 1, 2, 2, 2, 2]), "x int, band int"
    )
    moments_df = anova.group_moments(df, ["x"], ["band"])
    anova_p_value = anova.one_way_anova(moments_df).first().p_value
    assert anova.tukey_comparisons(moments_df).first().p_adjusted == pytest.approx(
        anova_p_value, abs=1e-5
    )


def test_large_survey_statistics_match_known_values(spark):
    counts = {(0, 0): 136_109, (0, 1): 8_742, (1, 0): 82_225, (1, 1): 26_604}
    counts_df = create_small_df(
        spark, [("high_bp", *cell, n) for cell, n in counts.items()], CELL_COUNTS_SCHEMA
    )
    result = hypothesis.odds_ratio(hypothesis.chi_square_test(counts_df)).first()
    actual = (
        result.chi_square,
        result.cramers_v,
        result.odds_ratio,
        result.ci_lower,
        result.ci_upper,
    )
    assert actual == pytest.approx(
        (17563.9813, 0.2631, 5.0375, 4.9099, 5.1685), abs=5e-5
    )
    intervals = collect_pandas(hypothesis.proportion_intervals(counts_df), "category")[
        ["ci_lower", "ci_upper"]
    ]
    assert intervals.round(6).values.tolist() == [
        [0.059137, 0.06159],
        [0.241913, 0.247019],
    ]
    moments_df = create_small_df(
        spark,
        [
            ("bmi", 0, 218_334, 27.80577005871738, 6.291413809060435**2, None),
            ("bmi", 1, 35_346, 31.94401063769592, 7.363400633798088**2, None),
        ],
        "variable string, target int, n bigint, mean double, variance double, skew double",
    )
    result = hypothesis.welch_test(moments_df).first()
    actual = (
        result.t_statistic,
        result.dof,
        result.cohens_d,
        result.ci_lower,
        result.ci_upper,
    )
    assert actual == pytest.approx(
        (99.9196, 44093.4028, 0.6414, 4.057065, 4.219416), abs=5e-5
    )


def test_counts_in_the_trillions_do_not_overflow(spark):
    counts = {(0, 0): 4, (0, 1): 1, (1, 0): 3, (1, 1): 2}
    counts_df = create_small_df(
        spark,
        [("x", *cell, n * 10**12) for cell, n in counts.items()],
        CELL_COUNTS_SCHEMA,
    )
    result = hypothesis.odds_ratio(hypothesis.chi_square_test(counts_df)).first()
    assert (result.cramers_v, result.odds_ratio) == pytest.approx(
        (5 / math.sqrt(525), 8 / 3)
    )
    assert collect_pandas(
        hypothesis.contingency_table(counts_df)
    ).expected.sum() == pytest.approx(1e13)
    lower_bounds = collect_pandas(
        hypothesis.proportion_intervals(counts_df), "category"
    ).ci_lower
    assert lower_bounds.tolist() == pytest.approx([0.2, 0.4], abs=1e-6)


def test_p_value_adjustment(spark):
    p_values_df = create_small_df(
        spark, enumerate([0.01, 0.04, 0.04, None, 0.5]), "test int, p_value double"
    )
    expected = {
        "fdr_bh": [0.04, 0.16 / 3, 0.16 / 3, 0.5],
        "bonferroni": [0.04, 0.16, 0.16, 1],
    }
    for method, adjusted in expected.items():
        actual = collect_pandas(
            hypothesis.adjust_p_values(p_values_df, method), "test"
        ).p_adjusted
        assert math.isnan(actual.pop(3)) and actual.tolist() == pytest.approx(adjusted)
    with pytest.raises(InvalidParameterError):
        hypothesis.adjust_p_values(p_values_df, "holm")


@pytest.mark.parametrize("level", [0, 1, -0.5, 95, math.nan, "0.95", True])
def test_confidence_level_must_be_strictly_between_0_and_1(spark, small_dir, level):
    with pytest.raises(InvalidParameterError):
        inference.share_intervals(spark, small_dir, level)
