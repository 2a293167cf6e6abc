"""Pairwise chi-square tests between categorical features with any number of levels."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from cohortwise.functions.distributions import chi_square_p_value
from cohortwise.functions.matrices import cross_products
from cohortwise.functions.sql import (
    aggregate,
    derive,
    over_clause,
    project,
    create_small_df,
)
from cohortwise.operators.evaluation import zero_if_negligible
from cohortwise.operators.hypothesis import MIN_EXPECTED_COUNT
from cohortwise.questionnaire import Variable

PAIR_KEYS = ["feature_a", "feature_b"]


def pairwise_contingency_tables(
    df: DataFrame, variables: Sequence[Variable]
) -> DataFrame:
    """Return ``observed`` and ``expected`` counts for each pair of valid codes of different variables.

    The cross products of the one-hot indicators give all the contingency tables in a single scan,
    without exploding rows. An invalid answer has no indicator, so it is excluded only from pairs
    involving that variable. ``expected`` is null if either code is absent from the pair's rows.
    """
    codes = sorted(
        (variable.name, code) for variable in variables for code in variable.allowed
    )
    counts = cross_products(df, [f"{name} <=> {code}" for name, code in codes], "1")
    cells = create_small_df(
        df.sparkSession,
        (
            (a, b, code_a, code_b, int(counts[i, j]))
            for (i, (a, code_a)), (j, (b, code_b)) in combinations(enumerate(codes), 2)
            if a != b
        ),
        "feature_a string, feature_b string, code_a int, code_b int, observed bigint",
    )
    total_a, total_b = (
        f"sum(observed) {over_clause([*PAIR_KEYS, code])}"
        for code in ("code_a", "code_b")
    )
    expected = f"try_divide(double({total_a}) * {total_b}, sum(observed) {over_clause(PAIR_KEYS)})"
    return derive(derive(cells, expected=expected), expected="nullif(expected, 0D)")


def pairwise_chi_square(cells: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square test and Cramer's V for each feature pair.

    The test results are null unless both features have at least two observed levels.
    """
    pair_stats = aggregate(
        cells,
        PAIR_KEYS,
        n="sum(observed)",
        levels_a="size(collect_set(nvl2(expected, code_a, NULL)))",
        levels_b="size(collect_set(nvl2(expected, code_b, NULL)))",
        departure="sum(pow(observed - expected, 2) / expected)",
        small=f"int(count_if(expected < {MIN_EXPECTED_COUNT}))",
    )
    if_testable = "if(least(levels_a, levels_b) > 1, {}, NULL)".format
    return project(
        pair_stats,
        *PAIR_KEYS,
        "n",
        "levels_a",
        "levels_b",
        chi_square=if_testable(zero_if_negligible("departure")),
        dof=if_testable("(levels_a - 1) * (levels_b - 1)"),
        p_value=chi_square_p_value("chi_square", "dof"),
        cramers_v=if_testable("sqrt(chi_square / n / (least(levels_a, levels_b) - 1))"),
        small_cells=if_testable("small"),
    )
