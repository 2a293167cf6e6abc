"""One-way ANOVA and post hoc tests across the levels of an ordinal feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortwise.functions.distributions import f_p_value, validate_level
from cohortwise.functions.rules import as_number
from cohortwise.functions.sql import (
    aggregate,
    array_of,
    derive,
    literal,
    over_clause,
    project,
    struct_of,
)
from cohortwise.functions.studentized_range import studentized_range_p_value
from cohortwise.operators.cells import aggregate_by_variable
from cohortwise.operators.hypothesis import (
    SIGNIFICANCE_LEVEL,
    adjust_p_values,
    welch_test,
)

ANALYSIS_KEYS = ["numeric_feature", "grouping_feature"]

_SS_WITHIN = "sum(coalesce(variance * (n - 1), 0D))"


def group_moments(
    df: DataFrame, numeric_cols: Sequence[str], grouping_cols: Sequence[str]
) -> DataFrame:
    """Compute each numeric feature's count, mean, variance and standard deviation per group."""
    stats = array_of(
        struct_of(
            numeric_feature=literal(name),
            n=f"count({value})",
            mean=f"if(min({value}) = max({value}), min({value}), avg({value}))",
            variance=f"var_samp({value})",
        )
        for name, value in zip(numeric_cols, map(as_number, numeric_cols))
    )
    groups = aggregate_by_variable(
        df, grouping_cols, ["value"], figures=stats
    ).selectExpr(
        "variable AS grouping_feature", "int(value) AS code", "inline(figures)"
    )
    return derive(groups.filter("code IS NOT NULL AND n > 0"), std="sqrt(variance)")


def one_way_anova(groups: DataFrame) -> DataFrame:
    """Compute the classical F-test and eta squared for each analysis in `group_moments`."""
    window = over_clause(ANALYSIS_KEYS)
    shifted = derive(groups, excess=f"mean - min(mean) {window}")
    with_grand_mean = derive(
        shifted, overall=f"try_divide(sum(n * excess) {window}, sum(n) {window})"
    )
    sums_of_squares = aggregate(
        with_grand_mean,
        ANALYSIS_KEYS,
        group_count="int(count_if(n > 0))",
        n="sum(n)",
        ss_between="coalesce(sum(n * pow(excess - overall, 2)), 0D)",
        ss_within=_SS_WITHIN,
    )
    tests = derive(
        sums_of_squares,
        dof_between="group_count - 1",
        dof_within="n - group_count",
        f_statistic=(
            "try_divide(try_divide(ss_between, dof_between), try_divide(ss_within, dof_within))"
        ),
    )
    return derive(
        tests,
        p_value=f_p_value("f_statistic", "dof_between", "dof_within"),
        eta_squared="try_divide(ss_between, ss_between + ss_within)",
    )


def _pair_with_higher_bands(groups: DataFrame) -> DataFrame:
    """Pair each level with every higher level, as ``other``. The questionnaire bounds the fan-out."""
    window = over_clause(
        ANALYSIS_KEYS, "code", "ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
    )
    with_higher_levels = derive(
        groups, higher=f"collect_list(struct(code, n, mean, variance)) {window}"
    )
    return derive(with_higher_levels, other="explode(higher)")


def pairwise_welch(groups: DataFrame, alpha: float = SIGNIFICANCE_LEVEL) -> DataFrame:
    """Run Welch's t-test on each pair of levels, controlling the false discovery rate over all tests."""
    pair_keys = ["grouping_feature", "code_a", "code_b"]
    lower = "0, n, mean, variance"
    higher = "1, other.n, other.mean, other.variance"
    moments = _pair_with_higher_bands(groups).selectExpr(
        "numeric_feature AS variable",
        "grouping_feature",
        "code AS code_a",
        "other.code AS code_b",
        "double(NULL) AS skew",
        f"stack(2, {lower}, {higher}) AS (target, n, mean, variance)",
    )
    tests = welch_test(moments, pair_keys).selectExpr(
        "variable AS numeric_feature",
        *pair_keys,
        "n_0 AS n_a",
        "n_1 AS n_b",
        "mean_difference",
        "t_statistic",
        "dof",
        "cohens_d",
        "p_value",
    )
    return adjust_p_values(tests, alpha=alpha).select(
        *tests.columns, "p_adjusted", "reject"
    )


def tukey_comparisons(
    groups: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Run the Tukey-Kramer test on each pair of levels, assuming equal variances."""
    window = over_clause(ANALYSIS_KEYS)
    pooled = derive(
        groups,
        group_count=f"count(*) {window}",
        dof=f"sum(n - 1) {window}",
        ss_within=f"{_SS_WITHIN} {window}",
    )
    std_error = "sqrt(try_divide(ss_within, dof) / 2 * (1 / n + 1 / other.n))"
    pairs = project(
        _pair_with_higher_bands(pooled),
        *ANALYSIS_KEYS,
        "group_count",
        "dof",
        code_a="code",
        code_b="other.code",
        n_a="n",
        n_b="other.n",
        mean_difference="other.mean - mean",
        q_statistic=f"try_divide(abs(mean_difference), {std_error})",
    )
    tests = pairs.withColumn(
        "p_adjusted", studentized_range_p_value("q_statistic", "group_count", "dof")
    )
    reject = f"p_adjusted < {literal(validate_level(alpha))}"
    return derive(tests.drop("group_count", "dof"), reject=reject)
