"""Confidence intervals, significance tests and effect sizes from value counts and moments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortwise.errors import InvalidParameterError
from cohortwise.functions.distributions import (
    chi_square_p_value,
    validate_level,
    t_critical_value,
    t_p_value,
)
from cohortwise.functions.estimates import (
    DEFAULT_LEVEL,
    odds_ratio_interval,
    percent,
    wilson_interval,
)
from cohortwise.functions.sql import (
    aggregate,
    array_of,
    derive,
    literal,
    over_clause,
    project,
    struct_of,
)
from cohortwise.operators.cells import CATEGORY, class_counts
from cohortwise.operators.joins import lookup_join
from cohortwise.operators.ordering import Ordering
from cohortwise.workspace import checkpoint

SIGNIFICANCE_LEVEL = 0.05
# The chi-square approximation is unreliable when a cell's expected count is below this.
MIN_EXPECTED_COUNT = 5
SKEW_THRESHOLD = 1

OVERALL_VARIABLE = "all"
TWO_BY_TWO_COLUMNS = ["yes_positives", "yes_negatives", "no_positives", "no_negatives"]


def with_overall_variable(features: Sequence[str]) -> dict[str, str]:
    """Add a constant variable to count so `proportion_intervals` also returns an overall row."""
    return {OVERALL_VARIABLE: "0", **{name: name for name in features}}


def proportion_intervals(
    counts_df: DataFrame, group_cols: Sequence[str] = (), level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Return the positive rate and its Wilson confidence interval for each observed category."""
    return project(
        class_counts(counts_df, group_cols).filter("negatives + positives > 0"),
        *group_cols,
        feature="variable",
        category=f"if(variable = '{OVERALL_VARIABLE}', variable, {CATEGORY})",
        n="negatives + positives",
        positives="positives",
        estimate="positives / n",
        **wilson_interval("positives", "n", level),
    )


def _with_marginal_totals(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return class counts per category with marginal totals. Missing values get a count of 0."""
    partition_cols = [*group_cols, "variable"]
    answered_df = derive(counts_df, n="if(value IS NULL, 0L, n)").repartition(
        *partition_cols
    )
    return derive(
        class_counts(answered_df, group_cols),
        in_category="negatives + positives",
        all_negatives=f"sum(negatives) {over_clause(partition_cols)}",
        all_positives=f"sum(positives) {over_clause(partition_cols)}",
    )


def _expected_count_expr(class_total: str) -> str:
    return f"try_divide(double(in_category) * {class_total}, all_negatives + all_positives)"


def contingency_table(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return observed and expected counts per observed category and class, including zero cells."""
    stack_expr = "stack(2, 0, negatives, all_negatives, 1, positives, all_positives)"
    unpivoted_df = _with_marginal_totals(counts_df, group_cols).selectExpr(
        "*", f"{stack_expr} AS (target, observed, in_class)"
    )
    return project(
        unpivoted_df.filter("in_category > 0 AND in_class > 0"),
        *group_cols,
        "variable AS feature",
        "int(value) AS category",
        "target",
        "observed",
        expected=_expected_count_expr("in_class"),
        small_expected=f"expected < {MIN_EXPECTED_COUNT}",
        row_percent=percent("observed", "in_category"),
    )


def chi_square_test(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Run Pearson's test of each variable against the target, without continuity correction.

    The statistics are null with fewer than two categories or classes. A 2x2 table also gets the
    four cell counts that `odds_ratio` needs, with the higher code as "yes". ``lowest_share`` and
    ``highest_share`` identify the categories with the lowest and highest positive percentage.
    """
    deviation = "double(positives) * all_negatives - double(negatives) * all_positives"
    denominator = "double(in_category) * all_negatives * all_positives"
    num_small_cells = " + ".join(
        f"count_if(in_category > 0 AND {_expected_count_expr(total)} < {MIN_EXPECTED_COUNT})"
        for total in ("all_negatives", "all_positives")
    )
    num_categories = "count_if(in_category > 0)"
    is_testable = f"{num_categories} > 1 AND sum(negatives) > 0 AND sum(positives) > 0"
    rate_struct = struct_of(percent=percent("positives", "in_category"), code=CATEGORY)
    observed_code = "if(in_category > 0, value, NULL)"
    two_by_two_exprs = {
        f"{answer}_{label}": f"if({num_categories} = 2, {agg_fn}({label}, {observed_code}), NULL)"
        for answer, agg_fn in (("yes", "max_by"), ("no", "min_by"))
        for label in ("positives", "negatives")
    }
    results_df = aggregate(
        _with_marginal_totals(counts_df, group_cols),
        [*group_cols, "variable"],
        n="sum(in_category)",
        chi_square=f"if({is_testable}, sum(try_divide(pow({deviation}, 2), {denominator})), NULL)",
        dof=f"if({is_testable}, int({num_categories}) - 1, NULL)",
        small_cells=f"if({is_testable}, int({num_small_cells}), NULL)",
        lowest_share=f"min(if(in_category > 0, {rate_struct}, NULL))",
        highest_share=f"max(if(in_category > 0, {rate_struct}, NULL))",
        **two_by_two_exprs,
    )
    return derive(
        results_df,
        p_value=chi_square_p_value("chi_square", "dof"),
        cramers_v="sqrt(try_divide(chi_square, n))",
    )


def odds_ratio(contingency_df: DataFrame, level: float = DEFAULT_LEVEL) -> DataFrame:
    """Add the odds ratio and its Woolf confidence interval, computed from `TWO_BY_TWO_COLUMNS`.

    If any count is 0, 0.5 is added to all four (the Haldane-Anscombe correction) and ``corrected``
    is true. If an answer or a class never occurs, the ratio is undefined and the results are null.
    """
    a, b, c, d = TWO_BY_TWO_COLUMNS
    has_nonzero_margins = f"least({a} + {b}, {c} + {d}, {a} + {c}, {b} + {d}) > 0"
    needs_correction = f"if({has_nonzero_margins}, least({a}, {b}, {c}, {d}) = 0, NULL)"
    a, b, c, d = (
        f"({count_col} + 0.5D * int(corrected))" for count_col in TWO_BY_TWO_COLUMNS
    )
    return derive(
        contingency_df,
        corrected=needs_correction,
        odds_ratio=f"{a} * {d} / ({b} * {c})",
        **odds_ratio_interval(
            "ln(odds_ratio)", f"sqrt(1 / {a} + 1 / {b} + 1 / {c} + 1 / {d})", level
        ),
    )


def _welch_statistics(moments_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pivot moments by class; add Welch's standard error and Satterthwaite's degrees of freedom."""
    agg_exprs = {}
    for target in (1, 0):
        agg_exprs[f"n_{target}"] = f"sum(if(target = {target}, n, 0))"
        for name in ("mean", "variance", "skew"):
            agg_exprs[f"{name}_{target}"] = f"max(if(target = {target}, {name}, NULL))"
    se_sq_1 = "try_divide(variance_1, n_1)"
    se_sq_0 = "try_divide(variance_0, n_0)"
    dof_denom = f"try_divide(pow({se_sq_1}, 2), n_1 - 1) + try_divide(pow({se_sq_0}, 2), n_0 - 1)"
    return derive(
        aggregate(moments_df, [*group_cols, "variable"], **agg_exprs),
        mean_difference="mean_1 - mean_0",
        std_error=f"sqrt({se_sq_1} + {se_sq_0})",
        dof=f"try_divide(pow({se_sq_1} + {se_sq_0}, 2), {dof_denom})",
    )


def _t_interval(estimate: str, level: float) -> dict[str, str]:
    return {
        "margin": f"std_error * {t_critical_value(level, 'dof')}",
        "ci_lower": f"{estimate} - margin",
        "ci_upper": f"{estimate} + margin",
    }


def welch_test(
    moments_df: DataFrame, group_cols: Sequence[str] = (), level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Run Welch's two-sided t-test of class 1 against class 0 using per-class moments."""
    pooled_variance = (
        "try_divide((n_1 - 1) * variance_1 + (n_0 - 1) * variance_0, n_1 + n_0 - 2)"
    )
    return derive(
        _welch_statistics(moments_df, group_cols),
        std_1="sqrt(variance_1)",
        std_0="sqrt(variance_0)",
        t_statistic="try_divide(mean_difference, std_error)",
        p_value=t_p_value("try_divide(mean_difference, std_error)", "dof"),
        **_t_interval("mean_difference", level),
        cohens_d=f"try_divide(mean_difference, sqrt({pooled_variance}))",
        skew_warning=f"(greatest(abs(skew_1), abs(skew_0)) > {SKEW_THRESHOLD}) IS TRUE",
    )


def mean_intervals(
    moments_df: DataFrame, group_cols: Sequence[str] = (), level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Return Student's t interval for each class mean and Welch's interval for their difference."""
    class_structs = [
        struct_of(
            group_name=f"'target {target}'",
            n=f"n_{target}",
            estimate=f"if(n_{target} > 1, mean_{target}, NULL)",
            std_error=f"sqrt(try_divide(variance_{target}, n_{target}))",
            dof=f"if(n_{target} > 1, n_{target} - 1D, NULL)",
        )
        for target in (0, 1)
    ]
    diff_struct = struct_of(
        group_name="'difference'",
        n="n_0 + n_1",
        estimate="if(least(n_0, n_1) > 1, mean_difference, NULL)",
        std_error="std_error",
        dof="dof",
    )
    estimates_df = _welch_statistics(moments_df, group_cols).selectExpr(
        *group_cols,
        "variable AS feature",
        f"inline({array_of([*class_structs, diff_struct])})",
    )
    interval_exprs = _t_interval("estimate", level)
    interval_exprs["margin"] = f"if(std_error = 0, 0D, {interval_exprs['margin']})"
    return derive(estimates_df, **interval_exprs).drop("margin")


def adjust_p_values(
    results_df: DataFrame, method: str = "fdr_bh", alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Apply a multiple testing correction, adding ``p_adjusted`` and ``reject``.

    All rows with a non-null ``p_value`` form one family of ``family_size`` tests. ``fdr_bh``
    controls the false discovery rate (Benjamini and Hochberg, 1995) and ``bonferroni`` controls
    the family-wise error rate.
    """
    multipliers = {
        "fdr_bh": "tests_total / (tests_total - tests_through + tied)",
        "bonferroni": "tests_total",
    }
    if method not in multipliers:
        raise InvalidParameterError(
            f"The method is one of {list(multipliers)}, not {method!r}."
        )
    alpha = validate_level(alpha)
    checkpointed_df = checkpoint(results_df)
    p_values_df = aggregate(
        checkpointed_df.filter("p_value IS NOT NULL"), ["p_value"], tied="count(*)"
    )
    adjusted_df = (
        Ordering.of(p_values_df, [], "p_value", descending=True)
        .running_sums(tests="tied")
        .running_minimum("p_adjusted", f"least(1D, p_value * {multipliers[method]})")
        .rows.selectExpr("p_value", "p_adjusted", "tests_total AS family_size")
    )
    return derive(
        lookup_join(checkpointed_df, adjusted_df, ["p_value"]),
        reject=f"p_adjusted <= {literal(alpha)}",
    )
