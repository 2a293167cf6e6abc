"""Statistical comparisons between any two groups, and pairwise feature associations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortwise.errors import InvalidParameterError
from cohortwise.functions.distributions import validate_level
from cohortwise.functions.estimates import DEFAULT_LEVEL, wilson_interval
from cohortwise.functions.sql import (
    aggregate,
    derive,
    sort_single_partition,
    literal,
    project,
    union_by_name,
)
from cohortwise.operators import associations, categories, cells, hypothesis
from cohortwise.operators.numeric import Distribution, compute_moments
from cohortwise.operators.variants import (
    CLEAN_VARIANTS,
    FULL,
    UNIQUE,
    tag_variant,
    valid_profiles,
    valid_responses,
)
from cohortwise.questionnaire import HEALTH_SURVEY
from cohortwise.sources.releases import Draft
from cohortwise.sources.tables import read_responses, read_table
from cohortwise.workspace import checkpoint, concurrently, resolve_output_dir

_ESTIMATE_COLUMNS = ["feature", "group_name", "n", "estimate", "ci_lower", "ci_upper"]
_TEST_COLUMNS = ["statistic", "dof", "p_value", "effect_value"]
_BOTH_GROUPS = -1
_GROUP_NAME_EXPR = "CASE target WHEN 1 THEN 'a' WHEN 0 THEN 'b' ELSE 'both' END"


@dataclass(frozen=True)
class Analysis:
    """Configuration for comparing ``features`` between two ``codes`` of the ``grouping`` column."""

    name: str
    features: Sequence[str]
    grouping: str = HEALTH_SURVEY.target
    codes: Sequence[float] = (1, 0)
    variant: str = FULL
    level: float = DEFAULT_LEVEL

    def __post_init__(self) -> None:
        HEALTH_SURVEY.select(self.features)
        validate_level(self.level)
        if HEALTH_SURVEY[self.grouping].name in self.features:
            raise InvalidParameterError(
                f"{self.grouping} groups the rows, so it is no feature."
            )
        if len(self.codes) != 2 or self.codes[0] == self.codes[1]:
            raise InvalidParameterError(
                f"Two different codes name the groups, not {self.codes!r}."
            )
        if self.variant not in CLEAN_VARIANTS:
            raise InvalidParameterError(
                f"{self.variant!r} is not one of {CLEAN_VARIANTS}."
            )


DEFAULT_ANALYSES = (
    Analysis("outcome", ("bmi", "age", "high_bp"), level=0.99),
    Analysis(
        "income_gap",
        ("ment_hlth", "gen_hlth", "no_docbc_cost"),
        "income",
        (1, 8),
        UNIQUE,
        0.9,
    ),
)


def _coded_results(
    value_counts: DataFrame, categorical_cols: Sequence[str], level: float
) -> DataFrame:
    """Estimate group a's proportion per code and overall; the overall row has a chi-square test."""
    categorical_counts = cells.fill_missing_variables(
        cells.only(value_counts, categorical_cols), categorical_cols, target=(0, 1)
    )
    tests = project(
        hypothesis.chi_square_test(categorical_counts),
        "variable AS feature",
        "chi_square AS statistic",
        "double(dof) AS dof",
        "p_value",
        "cramers_v AS effect_value",
        "if(small_cells > 0, 'Some cells expect fewer than 5 rows.', NULL) AS warning",
    )
    totals = aggregate(
        categorical_counts, ["variable"], n="sum(n)", positives="sum(n * target)"
    )
    overall = project(
        totals,
        "variable AS feature",
        "n",
        group_name=literal(hypothesis.OVERALL_VARIABLE),
        estimate="try_divide(positives, n)",
        **wilson_interval("positives", "n", level),
    )
    by_code = derive(
        hypothesis.proportion_intervals(categorical_counts, level=level),
        group_name="category",
    )
    return union_by_name(
        [by_code.select(*_ESTIMATE_COLUMNS), overall.join(tests, "feature")]
    )


def _numeric_results(
    df: DataFrame, numeric_cols: Sequence[str], level: float
) -> DataFrame:
    """Estimate the group means and their difference; the difference row has Welch's t-test."""
    moments = checkpoint(
        cells.fill_missing_variables(
            compute_moments(df, numeric_cols, ["target"]), numeric_cols
        )
    )
    tests = project(
        hypothesis.welch_test(moments, level=level),
        "variable AS feature",
        "'difference' AS group_name",
        "t_statistic AS statistic",
        "dof",
        "p_value",
        "cohens_d AS effect_value",
        "if(skew_warning, 'A group is strongly skewed.', NULL) AS warning",
        "mean_difference AS mean",
    )
    means = project(moments, "variable AS feature", "mean", group_name=_GROUP_NAME_EXPR)
    relabel_expr = "decode(group_name, 'target 1', 'a', 'target 0', 'b', group_name)"
    intervals = derive(
        hypothesis.mean_intervals(moments, level=level), group_name=relabel_expr
    )
    join_keys = ["feature", "group_name"]
    joined_df = intervals.select(*_ESTIMATE_COLUMNS).join(
        union_by_name([tests, means]), join_keys, "left"
    )
    # A single-row group has no confidence interval, but its mean is still reported.
    return derive(joined_df, estimate="mean")


def _summarise_features(
    value_counts: DataFrame,
    code_labels: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> dict[str, DataFrame]:
    """Summarise feature distributions for each group and for both groups combined."""
    with_totals_df = union_by_name(
        [value_counts, derive(value_counts, target=str(_BOTH_GROUPS))]
    )
    counts = aggregate(with_totals_df, ["variable", "target", "value"], n="sum(n)")
    tables = {}
    if categorical_cols:
        labels = cells.documented_codes(code_labels, categorical_cols)
        filled_counts = cells.fill_missing_cells(
            counts, labels, target=(1, 0, _BOTH_GROUPS)
        )
        proportions = categories.category_shares(
            cells.only(filled_counts, categorical_cols), ["target"]
        )
        tables["category_summary"] = sort_single_partition(
            proportions, "variable", "-target", "double(category)"
        )
    if numeric_cols:
        numeric_stats = Distribution(
            cells.only(counts, numeric_cols), ["variable", "target"]
        ).summary()
        tables["numeric_summary"] = sort_single_partition(
            numeric_stats, "variable", "-target"
        )
    return {
        name: derive(table, group_name=_GROUP_NAME_EXPR).drop("target")
        for name, table in tables.items()
    }


def _run_analysis(
    draft: Draft, analysis: Analysis, responses: DataFrame, code_labels: DataFrame
) -> dict:
    """Write the tables for one analysis and return its metadata. Group a is the positive class."""
    survey, (code_a, code_b) = HEALTH_SURVEY.select(analysis.features), map(
        literal, analysis.codes
    )
    build_variant = valid_responses if analysis.variant == FULL else valid_profiles
    filtered_df = build_variant(responses, HEALTH_SURVEY).filter(
        f"{analysis.grouping} IN ({code_a}, {code_b})"
    )
    is_group_a = f"int({analysis.grouping} = {code_a})"
    df = checkpoint(project(filtered_df, *analysis.features, target=is_group_a))
    value_counts = checkpoint(cells.count_values(df, analysis.features, ["target"]))
    result_dfs = (
        [_coded_results(value_counts, survey.coded, analysis.level)]
        if survey.coded
        else []
    )
    result_dfs += (
        [_numeric_results(df, survey.numeric, analysis.level)] if survey.numeric else []
    )
    results = union_by_name(result_dfs).selectExpr(
        f"{literal(analysis.name)} AS analysis_name",
        *_ESTIMATE_COLUMNS,
        *_TEST_COLUMNS,
        "warning",
    )
    tables = _summarise_features(
        value_counts, code_labels, survey.coded, survey.numeric
    )
    tables["results"] = sort_single_partition(
        results, "feature", "try_cast(group_name AS INT)", "group_name"
    )
    outputs = {
        f"{analysis.name}/{name}": tag_variant(t, analysis.variant)
        for name, t in tables.items()
    }
    draft.write_all(outputs, "csv")
    return {**asdict(analysis), "row_count": df.count()}


def run_analysis_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] | str | None = None,
    grouping: str | None = None,
    codes: Sequence[float] | None = None,
    variant: str | None = None,
    level: float | None = None,
) -> DataFrame:
    """Compare selected features between two groups with summaries, estimates and hypothesis tests.

    Passing ``features`` runs a single `Analysis` named ``custom``, using defaults for omitted
    options. With no options, `DEFAULT_ANALYSES` run. Categorical features get group a's proportion
    per code and a chi-square test; numeric features get the group means and Welch's t-test.
    """
    options = {"grouping": grouping, "codes": codes, "variant": variant, "level": level}
    overrides = {name: value for name, value in options.items() if value is not None}
    analyses = DEFAULT_ANALYSES
    if features is not None or overrides:
        feature_names = (
            features.split(",") if isinstance(features, str) else list(features or ())
        )
        analyses = [Analysis("custom", feature_names, **overrides)]
    inputs = read_responses(spark, data_dir), read_table(spark, data_dir, "code_labels")
    draft = Draft(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/analyses",
        "run_analysis_profiles",
    )
    tasks = {
        analysis.name: partial(_run_analysis, draft, analysis, *inputs)
        for analysis in analyses
    }
    release = draft.publish(analyses=concurrently(spark, tasks))
    results = union_by_name(release.table(f"{name}/results") for name in tasks)
    return results.select("analysis_name", *_ESTIMATE_COLUMNS, *_TEST_COLUMNS)


def feature_pair_associations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test each pair of categorical features for association, to reveal shared feature importance.

    Each pair uses the responses in which both answers are valid. ``p_adjusted`` controls the false
    discovery rate over all pairs. The observed and expected counts are published as ``cells``.
    """
    categorical_vars = [HEALTH_SURVEY[name] for name in HEALTH_SURVEY.coded]
    counts = checkpoint(
        associations.pairwise_contingency_tables(
            read_responses(spark, data_dir), categorical_vars
        )
    )
    tests = hypothesis.adjust_p_values(associations.pairwise_chi_square(counts))
    stat_cols = "n levels_a levels_b chi_square dof p_value p_adjusted cramers_v small_cells".split()
    pair_keys = associations.PAIR_KEYS
    job_name = "feature_pair_associations"
    draft = Draft(
        spark, f"{resolve_output_dir(spark, output_dir)}/feature_pairs", job_name
    )
    tables = {
        "cells": sort_single_partition(
            counts.filter("expected IS NOT NULL"), *pair_keys, "code_a", "code_b"
        ),
        "tests": sort_single_partition(
            tests.select(*pair_keys, *stat_cols), *pair_keys
        ),
    }
    draft.write_all(tables, "csv")
    return draft.publish().table("tests")
