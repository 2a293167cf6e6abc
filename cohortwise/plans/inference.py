"""Confidence intervals, correlations and hypothesis tests for the survey features and outcome."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.estimates import DEFAULT_LEVEL
from cohortwise.functions.rules import nullify_invalid_answers
from cohortwise.functions.sql import derive, literal, project, create_small_df
from cohortwise.operators import anova, correlation, hypothesis
from cohortwise.operators.categories import binary_contingency_tables
from cohortwise.operators.cells import (
    count_values,
    count_values_by_variant,
    fill_missing_cells,
    fill_missing_variables,
)
from cohortwise.operators.hypothesis import OVERALL_VARIABLE
from cohortwise.operators.numeric import compute_moments
from cohortwise.operators.ranks import kruskal_wallis
from cohortwise.operators.variants import (
    CLEAN_VARIANTS,
    FULL,
    UNIQUE,
    VARIANT,
    VARIANT_WEIGHTS,
    answer_patterns,
    tag_variant,
    valid_responses,
)
from cohortwise.plans.inputs import (
    read_labelled_responses,
    read_profiles,
    read_valid_responses,
)
from cohortwise.questionnaire import BINARY, HEALTH_SURVEY, ORDINAL
from cohortwise.sources.releases import Draft
from cohortwise.sources.tables import read_responses
from cohortwise.workspace import resolve_output_dir

BANDED_FEATURES = HEALTH_SURVEY.of_kind(ORDINAL)
# Variables with a meaningful ordering, suitable for rank correlation.
RANKED_VARIABLES = (
    "bmi",
    "ment_hlth",
    "phys_hlth",
    "age",
    "education",
    "income",
    "gen_hlth",
    "diabetes_binary",
)


def _valid_answer_exprs(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    return nullify_invalid_answers(df, (HEALTH_SURVEY[name] for name in columns))


def _valid_class_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each coded feature by class, treating invalid answers as missing."""
    responses = read_labelled_responses(spark, data_dir)
    return count_values(
        responses, _valid_answer_exprs(responses, HEALTH_SURVEY.coded), ["target"]
    )


def variant_proportion_intervals(
    profiles: DataFrame, level: float = DEFAULT_LEVEL
) -> DataFrame:
    value_counts = count_values_by_variant(
        profiles, hypothesis.with_overall_variable(HEALTH_SURVEY.coded), ["target"]
    )
    return hypothesis.proportion_intervals(value_counts, [VARIANT], level)


def share_intervals(
    spark: SparkSession, data_dir: str, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Compute Wilson confidence intervals for the positive rate, overall and per observed category.

    Returns one row per clean variant, coded feature and code. Feature ``all`` covers the whole variant.
    """
    return variant_proportion_intervals(read_profiles(spark, data_dir), level)


def mean_intervals(
    spark: SparkSession, data_dir: str, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Compute confidence intervals for each numeric feature's class means and their difference.

    For each clean variant, class means use Student's t interval and the difference (class 1 minus
    class 0) uses Welch's. The statistics are null if a class has fewer than two rows.
    """
    features = HEALTH_SURVEY.numeric
    full_moments = tag_variant(
        compute_moments(read_valid_responses(spark, data_dir), features, ["target"]),
        FULL,
    )
    unique_moments = tag_variant(
        compute_moments(read_profiles(spark, data_dir), features, ["target"]), UNIQUE
    )
    moments = fill_missing_variables(
        full_moments.union(unique_moments), features, dataset_variant=CLEAN_VARIANTS
    )
    return hypothesis.mean_intervals(moments, [VARIANT], level)


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations between the ordered variables for all three variants.

    Each pair uses the rows where both values are valid. Ranks are recomputed within those rows,
    and ties get their average rank. ``rho`` is null where a variable is constant.
    """
    patterns = answer_patterns(read_responses(spark, data_dir), HEALTH_SURVEY)
    value_exprs = _valid_answer_exprs(patterns, RANKED_VARIABLES)
    return correlation.spearman_matrix(patterns, value_exprs, VARIANT_WEIGHTS)


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of answers over rows where both are valid.

    Returns one row per ordered pair, treating codes as numeric. The correlation is null where a
    variable is constant.
    """
    responses = read_responses(spark, data_dir)
    return correlation.pearson_matrix(
        responses, _valid_answer_exprs(responses, HEALTH_SURVEY.answer_names)
    )


def contingency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each coded feature against the outcome.

    Returns observed counts, expected counts and row percentages over the responses where both the
    feature and the outcome are valid. Zero-count combinations of an observed code and class are kept.
    """
    return hypothesis.contingency_table(_valid_class_cells(spark, data_dir))


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each coded feature for independence from the outcome and report Cramer's V.

    Uses the tables from `contingency_tables`, without continuity correction. In a large survey
    nearly every p-value is tiny, so features should be compared by effect size.
    """
    value_counts = fill_missing_variables(
        _valid_class_cells(spark, data_dir), HEALTH_SURVEY.coded
    )
    return hypothesis.chi_square_test(value_counts).selectExpr(
        "variable AS feature",
        "n",
        "chi_square",
        "dof",
        "p_value",
        "cramers_v",
        "small_cells",
    )


def crude_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each binary feature's unadjusted odds ratio, overall and stratified by age band.

    Uses the valid responses and Woolf's confidence intervals. A ratio that shrinks after
    stratification indicates confounding by age.
    """
    features = HEALTH_SURVEY.of_kind(BINARY)
    value_counts = count_values(
        read_valid_responses(spark, data_dir), features, ["age", "target"]
    )
    by_age = derive(
        value_counts, age_band=f"explode(array(string(age), '{OVERALL_VARIABLE}'))"
    )
    tables = binary_contingency_tables(
        fill_missing_variables(by_age, features, age_band=[OVERALL_VARIABLE]),
        ["age_band"],
    )
    return hypothesis.odds_ratio(tables).selectExpr(
        "variable AS feature",
        "age_band",
        *hypothesis.TWO_BY_TWO_COLUMNS,
        "odds_ratio",
        "ci_lower",
        "ci_upper",
        "corrected",
    )


def welch_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test between the classes for each numeric feature, and flag strong skew.

    Each test uses the responses where both the feature and the outcome are valid. Differences are
    class 1 minus class 0, reported with Welch's confidence interval and Cohen's d.
    """
    responses = read_labelled_responses(spark, data_dir)
    class_moments = compute_moments(
        responses, _valid_answer_exprs(responses, HEALTH_SURVEY.numeric), ["target"]
    )
    return hypothesis.welch_test(
        fill_missing_variables(class_moments, HEALTH_SURVEY.numeric)
    ).selectExpr(
        "variable AS feature",
        *(
            f"{stat}_{target}"
            for stat in ("n", "mean", "std", "skew")
            for target in (1, 0)
        ),
        "mean_difference",
        "t_statistic",
        "dof",
        "p_value",
        "ci_lower",
        "ci_upper",
        "cohens_d",
        "skew_warning",
    )


def _band_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return anova.group_moments(
        read_valid_responses(spark, data_dir), HEALTH_SURVEY.numeric, BANDED_FEATURES
    )


def anova_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a one-way ANOVA of each numeric feature across the bands of each ordinal feature.

    The count, mean and standard deviation of each band are written to the ``groups`` table.
    """
    draft = Draft(
        spark, f"{resolve_output_dir(spark, output_dir)}/anova", "anova_tests"
    )
    group_stats = draft.write(
        "groups", tag_variant(_band_moments(spark, data_dir), FULL), "csv"
    )
    draft.publish()
    feature_pairs = [
        (feature, factor)
        for feature in HEALTH_SURVEY.numeric
        for factor in BANDED_FEATURES
    ]
    expected_pairs = create_small_df(
        spark, feature_pairs, "numeric_feature string, grouping_feature string"
    )
    return anova.one_way_anova(fill_missing_cells(group_stats, expected_pairs))


def tukey_posthoc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Tukey's post hoc test to identify which bands differ after a significant ANOVA.

    Returns one row per numeric feature, ordinal feature and pair of bands, over the valid responses.
    ``p_adjusted`` corrects for all pairwise comparisons within that ANOVA.
    """
    return anova.tukey_comparisons(_band_moments(spark, data_dir))


def pairwise_welch_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise Welch's t-tests between bands, without assuming equal variances.

    Covers the same comparisons as `tukey_posthoc`, but treats them all as one Benjamini-Hochberg
    family to control the false discovery rate.
    """
    return anova.pairwise_welch(_band_moments(spark, data_dir))


def kruskal_wallis_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classes and bands with the rank-based Kruskal-Wallis test, which is robust to skew.

    Returns one row per numeric feature and grouping variable (the ordinal features and the target),
    over the valid responses.
    """
    responses = valid_responses(read_responses(spark, data_dir), HEALTH_SURVEY)
    return kruskal_wallis(
        responses, HEALTH_SURVEY.numeric, [*BANDED_FEATURES, HEALTH_SURVEY.target]
    )


def site_tests_fdr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test per binary feature and site, controlling the overall false discovery rate.

    A test requires both codes and both classes among the site's valid responses. Running thousands
    of tests yields false positives, so each reports a Benjamini-Hochberg and a Bonferroni decision.
    """
    responses = read_valid_responses(spark, data_dir).filter("site_id IS NOT NULL")
    value_counts = count_values(
        responses, HEALTH_SURVEY.of_kind(BINARY), ["site_id", "target"]
    )
    tests = hypothesis.chi_square_test(value_counts, ["site_id"]).filter(
        "chi_square IS NOT NULL"
    )
    test_family = tests.selectExpr(
        "site_id", "variable", "n", "chi_square", "p_value", "small_cells"
    )
    return project(
        hypothesis.adjust_p_values(test_family),
        "site_id",
        "variable AS feature",
        "n",
        "family_size",
        "chi_square",
        "p_value",
        "p_adjusted",
        reject_fdr="reject",
        reject_bonferroni=f"p_value < {literal(hypothesis.SIGNIFICANCE_LEVEL)} / family_size",
        small_expected="small_cells > 0",
    )
