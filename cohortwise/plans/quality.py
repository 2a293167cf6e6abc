"""Data quality checks on the responses: rule violations, missing values, outliers and duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.rules import is_finite, is_missing, nullify_invalid_answers
from cohortwise.functions.sql import aggregate, derive, project, create_small_df
from cohortwise.operators import quality, sketches, validation, variants
from cohortwise.operators.cells import (
    count_values,
    count_values_by_variant,
    fill_missing_variables,
)
from cohortwise.operators.numeric import (
    ABOVE_FENCE,
    BELOW_FENCE,
    Distribution,
    extreme_values,
)
from cohortwise.operators.variants import ALL_VARIANTS, RAW, UNIQUE, VARIANT
from cohortwise.questionnaire import DISCRETE, HEALTH_SURVEY
from cohortwise.sources.releases import Draft
from cohortwise.sources.tables import read_responses, read_table
from cohortwise.workspace import checkpoint, concurrently, resolve_output_dir

PREVIEW_ROWS = 10


def validate_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and invalid values in each column according to the codebook rules.

    Returns one row per answer column, over all responses. A value that violates several rules counts
    once, and a column missing from the codebook is checked only for infinities.
    """
    codebook = read_table(spark, data_dir, "codebook")
    rules = validation.codebook_variables(codebook, HEALTH_SURVEY.answer_names)
    return validation.check_variables(read_responses(spark, data_dir), rules)


def unexpected_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed codes in each coded column, and those that the survey does not define.

    This surfaces refusal codes such as 7 or 99. Both lists are complete, sorted in ascending order
    and comma-separated.
    """
    columns = [*HEALTH_SURVEY.coded, HEALTH_SURVEY.target]
    value_counts = fill_missing_variables(
        count_values(read_responses(spark, data_dir), columns), columns
    )
    report = validation.observed_codes(
        value_counts, [HEALTH_SURVEY[name] for name in columns]
    )
    return report.withColumnRenamed("variable", "variable_name")


def health_days_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days-per-month answers that are out of range, and those heaped at 0 and 30 days."""
    columns = HEALTH_SURVEY.of_kind(DISCRETE)
    value_counts = fill_missing_variables(
        count_values(read_responses(spark, data_dir), columns), columns
    )
    report = validation.range_check(
        value_counts, [HEALTH_SURVEY[name] for name in columns]
    )
    return report.withColumnRenamed("variable", "variable_name")


def data_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report row counts, missing values, duplicates, constant columns and class counts.

    Covers all three variants. The JSON output also includes a profile of each column.
    """
    patterns = checkpoint(
        variants.answer_patterns(read_responses(spark, data_dir), HEALTH_SURVEY)
    )
    value_counts = count_values_by_variant(
        patterns, HEALTH_SURVEY.answer_names, variants=ALL_VARIANTS
    )
    report = quality.quality_report(
        quality.repeat_counts(patterns, HEALTH_SURVEY, ALL_VARIANTS),
        quality.column_profile(value_counts, [VARIANT]),
        HEALTH_SURVEY,
    )
    draft = Draft(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/data_quality",
        "data_quality_report",
    )
    saved_report = draft.write("reports", report, "json")
    draft.publish()
    return saved_report.selectExpr(
        VARIANT,
        "row_count",
        "missing_cells",
        "distinct_patterns",
        "duplicate_rows",
        "duplicate_rate_percent",
        "rows_in_repeated_patterns",
        "constant_columns",
        "negatives",
        "positives",
    )


def variable_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a data dictionary with each column's description, missing count and distinct count.

    Returns one row per answer column, over all responses. Distinct counts are exact and include
    invalid values.
    """
    answers = read_responses(spark, data_dir).selectExpr(*HEALTH_SURVEY.answer_names)
    profile = quality.column_profile(count_values(answers, HEALTH_SURVEY.answer_names))
    return quality.data_dictionary(
        profile, answers.dtypes, read_table(spark, data_dir, "codebook")
    )


def bmi_outlier_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the BMI outliers in each variant using the 1.5 * IQR rule.

    Quartiles are exact and computed over finite values. Outliers may be genuine, so they are
    reported but not removed.
    """
    responses = read_responses(spark, data_dir)
    value_counts = count_values_by_variant(
        variants.valid_profiles(responses, HEALTH_SURVEY), ["bmi"]
    ).unionByName(variants.tag_variant(count_values(responses, ["bmi"]), RAW))
    all_variants = create_small_df(spark, zip(ALL_VARIANTS), f"{VARIANT} string")
    outlier_stats = all_variants.join(
        Distribution(value_counts, [VARIANT]).box_plot(), VARIANT, "left"
    )
    return outlier_stats.fillna(0, ["n", "below_count", "above_count"]).selectExpr(
        VARIANT,
        "n",
        "q1",
        "q3",
        "iqr",
        "lower_boundary",
        "upper_boundary",
        "below_count",
        "above_count",
        "flagged_percent",
    )


def site_bmi_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the responses whose BMI is an outlier within their site.

    Populations differ between sites, so the 1.5 * IQR fences use each site's exact quartiles. All
    responses with a site and a finite BMI are considered.
    """
    responses = read_responses(spark, data_dir).filter(
        f"site_id IS NOT NULL AND {is_finite('bmi')}"
    )
    bmi_values = project(responses, "response_id", "site_id", value="bmi")
    value_counts = aggregate(bmi_values, ["site_id", "value"], n="count(*)")
    with_fences = Distribution(value_counts, ["site_id"]).with_fences(bmi_values)
    return project(
        with_fences.filter(f"{BELOW_FENCE} OR {ABOVE_FENCE}"),
        "response_id",
        "site_id",
        "value AS bmi",
        "lower_boundary",
        "upper_boundary",
        direction=f"if({BELOW_FENCE}, 'below', 'above')",
    )


def bmi_extreme_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lowest and ten highest BMI values among the valid responses."""
    responses = variants.valid_responses(read_responses(spark, data_dir), HEALTH_SURVEY)
    tails = extreme_values(count_values(responses, ["bmi"]), PREVIEW_ROWS)
    return project(tails, "tail_name", "tail_rank", bmi="value", respondents="n")


def top_repeated_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently duplicated answer patterns, including invalid ones.

    An unusually frequent pattern suggests a default value or an ingestion error. Missing answers
    compare as equal, and ties are broken by lowest response id.
    """
    patterns = variants.answer_patterns(read_responses(spark, data_dir), HEALTH_SURVEY)
    return quality.most_repeated(patterns, PREVIEW_ROWS).selectExpr(
        "repeat_rank",
        "response_id AS first_response_id",
        "copies",
        *HEALTH_SURVEY.answer_names,
    )


def conflicting_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feature vectors with conflicting labels, each identified by its lowest response id.

    Deduplication keeps one row per label for these vectors, so models need a grouped split even on
    deduplicated data.
    """
    vectors = variants.feature_vectors(read_responses(spark, data_dir), HEALTH_SURVEY)
    return quality.conflicting_vectors(vectors)


def complete_case_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = ("bmi", "age", "high_bp"),
) -> DataFrame:
    """Build a complete-case table of the selected features, with one row per profile.

    Rows are deduplicated on all answers before columns are dropped, because respondents who differ
    only in unselected columns are not duplicates. Rows with an invalid target are quarantined, and
    the manifest accounts for every source row.
    """
    columns = HEALTH_SURVEY.select(features).answer_names
    responses = read_responses(spark, data_dir)
    status_expr = (
        f"CASE WHEN {' OR '.join(map(is_missing, columns))} THEN 'missing' "
        f"WHEN {HEALTH_SURVEY.target} IN (0, 1) THEN 'kept' ELSE 'quarantined' END"
    )
    patterns = variants.answer_patterns(responses, HEALTH_SURVEY)
    patterns = checkpoint(patterns.select("response_id", *columns, "copies"))
    complete_cases = variants.tag_variant(
        patterns.filter(f"{status_expr} = 'kept'").drop("copies"), UNIQUE
    )
    row_counts = aggregate(
        derive(patterns, fate=status_expr),
        source_rows="sum(copies)",
        dropped_missing_rows="sum(if(fate = 'missing', copies, 0))",
        quarantined_rows="sum(if(fate = 'quarantined', copies, 0))",
        dropped_duplicate_rows="sum(if(fate = 'kept', copies - 1, 0))",
    ).fillna(0)
    draft = Draft(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/extract",
        "complete_case_extract",
    )
    results = concurrently(
        spark,
        {
            "extract": lambda: draft.write("extract", complete_cases),
            "aside": lambda: draft.write(
                "quarantine", responses.filter(f"{status_expr} = 'quarantined'")
            ),
            "counts": lambda: row_counts.first().asDict(),
        },
    )
    draft.publish(features=list(features), **results["counts"])
    return results["extract"]


def approx_site_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the numeric features per site, in one pass with bounded memory.

    Invalid values are excluded per variable. Counts and ranges are exact, and each quartile is an
    observed value with a rank error of at most 0.02% of the count.
    """
    responses = read_responses(spark, data_dir).filter("site_id IS NOT NULL")
    value_exprs = nullify_invalid_answers(
        responses, (HEALTH_SURVEY[name] for name in HEALTH_SURVEY.numeric)
    )
    return sketches.sketch_quartiles(responses, value_exprs, ["site_id"])


def approx_distinct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct profile count and duplicate rate per survey year using sketches.

    Row counts are exact and distinct counts have a standard error below 1%. The cumulative columns
    count each profile once across the current and all earlier years.
    """
    responses = read_responses(spark, data_dir)
    return sketches.sketch_profile_growth(responses, HEALTH_SURVEY, "survey_year")
