"""Exploratory analysis: validate any table and analyse individual features by their type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from cohortwise.errors import DataValidationError, InvalidParameterError
from cohortwise.functions.estimates import DEFAULT_LEVEL
from cohortwise.functions.rules import (
    all_valid,
    as_number,
    is_finite,
    is_missing,
    nan_to_null,
)
from cohortwise.functions.sql import aggregate, derive, literal_array, project
from cohortwise.operators import categories, hypothesis
from cohortwise.operators.cells import (
    documented_codes,
    valid_codes,
    only,
    count_values,
    count_values_by_variant,
    fill_missing_cells,
)
from cohortwise.operators.numeric import Distribution, compute_moments
from cohortwise.operators.quality import Snapshot, dataset_facts, repeat_counts
from cohortwise.operators.validation import require_numeric, validation_summary
from cohortwise.operators.variants import CLEAN_VARIANTS, FULL, RAW, tag_variant
from cohortwise.questionnaire import Questionnaire
from cohortwise.workspace import checkpoint


def _require_binary_target(df: DataFrame, target_col: str) -> None:
    if not df.filter(f"({target_col} IN (0, 1)) IS NOT TRUE").isEmpty():
        raise DataValidationError(f"{target_col} must be 0 or 1 in every row.")


def _select_validated_feature(
    df: DataFrame, survey: Questionnaire, feature: str
) -> DataFrame:
    """Select the feature and ``target``. Feature values may be missing but not infinite."""
    require_numeric(df, survey.select([feature]).answer_names)
    _require_binary_target(df, survey.target)
    feature_df = project(
        df, **{feature: as_number(feature)}, target=f"int({survey.target})"
    )
    if not feature_df.filter(f"NOT {is_finite(feature)}").isEmpty():
        raise DataValidationError(f"{feature} holds an infinite value.")
    return feature_df


def validate_table(
    df: DataFrame, survey: Questionnaire, expected: Snapshot | None = None
) -> DataFrame:
    """Return a one-row report of ``errors`` and ``warnings``. Only errors affect ``is_valid``.

    The table should have exactly the survey's answer columns. Schema errors are reported the same
    way as value errors, and drift from the ``expected`` counts is only a warning.
    """
    cols = survey.answer_names
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    errors = [f"{name}: absent" for name in cols if name not in df.columns]
    errors += [f"{name}: not in the survey" for name in df.columns if name not in cols]
    errors += [
        f"{name}: not numeric"
        for name in cols
        if name in set(df.columns) - numeric_cols
    ]
    answer_exprs = {
        name: as_number(name if name in numeric_cols else "NULL") for name in cols
    }
    agg_df = aggregate(project(df, **answer_exprs), cols, copies="count(*)")
    flagged_df = checkpoint(
        derive(agg_df, is_valid=f"{all_valid(agg_df, survey.answers)} IS TRUE")
    )
    drift = (
        dataset_facts(flagged_df, survey).snapshot.drift_from(expected)
        if expected
        else []
    )
    counts_df = only(
        count_values_by_variant(flagged_df, cols, variants=[RAW]), numeric_cols
    )
    summary_df = validation_summary(
        counts_df, repeat_counts(flagged_df, survey, [RAW]), survey
    )
    report_df = derive(
        summary_df,
        errors=f"concat(CAST({literal_array(errors)} AS ARRAY<STRING>), coalesce(errors, array()))",
        warnings=f"concat(warnings, CAST({literal_array(drift)} AS ARRAY<STRING>))",
    )
    return derive(report_df, is_valid="size(errors) = 0")


def build_analysis_table(
    df: DataFrame,
    survey: Questionnaire,
    features: Sequence[str],
    variant: str = FULL,
    drop_missing: bool = False,
) -> DataFrame:
    """Select the given features and the target, tagged with the dataset variant.

    The unique variant deduplicates on all of the survey's answer columns before dropping any.
    """
    if variant not in CLEAN_VARIANTS:
        raise InvalidParameterError(
            f"The variant is one of {CLEAN_VARIANTS}, not {variant!r}."
        )
    output_cols = survey.select(features).answer_names
    required_cols = output_cols if variant == FULL else survey.answer_names
    require_numeric(df, required_cols)
    if drop_missing:
        df = df.filter(f"NOT ({' OR '.join(map(is_missing, output_cols))})")
    _require_binary_target(df, survey.target)
    if variant != FULL:
        df = project(df, **nan_to_null(df, required_cols)).distinct()
    return tag_variant(df.selectExpr(*output_cols), variant)


def describe_feature(
    df: DataFrame,
    survey: Questionnaire,
    feature: str,
    code_labels_df: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Return a feature's ``summary`` and ``by_target`` stats, and ``prevalence`` if categorical."""
    counts_df = checkpoint(
        count_values(
            _select_validated_feature(df, survey, feature), [feature], ["target"]
        )
    )
    if feature in survey.numeric:
        totals_df = aggregate(counts_df, ["variable", "value"], n="sum(n)")
        nulls_df = aggregate(
            counts_df, ["variable"], missing_count="sum(if(value IS NULL, n, 0))"
        )
        summary_df = nulls_df.join(
            Distribution(totals_df, ["variable"]).summary(), "variable", "left"
        )
        return {
            "summary": summary_df.fillna(0, ["n"]),
            "by_target": Distribution(counts_df, ["variable", "target"]).box_plot(),
        }
    codes_df = valid_codes(df.sparkSession, survey, [feature])
    if code_labels_df is not None:
        codes_df = codes_df.union(documented_codes(code_labels_df, [feature]))
    counts_df = fill_missing_cells(counts_df, codes_df, target=(0, 1))
    return {
        "summary": categories.category_shares(counts_df),
        "by_target": categories.category_shares(counts_df, ["target"]).filter(
            "group_size > 0"
        ),
        "prevalence": categories.prevalence(counts_df),
    }


def feature_intervals(
    df: DataFrame, survey: Questionnaire, feature: str, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Compute confidence intervals for a feature.

    Numeric features get intervals for the class means and their difference. Categorical features
    get intervals for the positive rate, per category and overall.
    """
    feature_df = _select_validated_feature(df, survey, feature)
    if feature in survey.numeric:
        return hypothesis.mean_intervals(
            compute_moments(feature_df, [feature], ["target"]), level=level
        )
    counts_df = count_values(
        feature_df, hypothesis.with_overall_variable([feature]), ["target"]
    )
    return hypothesis.proportion_intervals(
        counts_df.filter("value IS NOT NULL"), level=level
    )


def feature_association(
    df: DataFrame, survey: Questionnaire, feature: str, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Run Welch's t-test on a numeric feature, otherwise chi-square with an odds ratio if 2x2."""
    feature_df = _select_validated_feature(df, survey, feature)
    if feature in survey.numeric:
        result_df = hypothesis.welch_test(
            compute_moments(feature_df, [feature], ["target"]), level=level
        )
        return derive(result_df, test="'welch'")
    result_df = hypothesis.chi_square_test(
        count_values(feature_df, [feature], ["target"])
    )
    return derive(hypothesis.odds_ratio(result_df, level), test="'chi_square'")
