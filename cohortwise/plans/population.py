"""Population estimates that account for the survey's weights, strata and sampling units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.estimates import DEFAULT_LEVEL
from cohortwise.functions.sql import sort_single_partition
from cohortwise.operators.design import ComplexSurveySample
from cohortwise.operators.variants import FULL, VARIANT, tag_variant
from cohortwise.questionnaire import HEALTH_SURVEY
from cohortwise.sources.releases import Draft
from cohortwise.sources.tables import read_responses, read_table
from cohortwise.workspace import resolve_output_dir


def _load_designed_sample(spark: SparkSession, data_dir: str) -> ComplexSurveySample:
    responses = read_responses(spark, data_dir)
    return ComplexSurveySample(
        responses, read_table(spark, data_dir, "response_design"), HEALTH_SURVEY
    )


def weighted_prevalence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    level: float = DEFAULT_LEVEL,
) -> DataFrame:
    """Estimate population prevalence with confidence intervals, overall and per category.

    The unweighted sample prevalence is reported alongside each estimate. Intervals are null for
    single-class categories, or if no stratum has at least two sampling units.
    """
    sample = _load_designed_sample(spark, data_dir).narrowed(HEALTH_SURVEY.coded)
    prevalence = sort_single_partition(
        sample.prevalence(level), "feature", "try_cast(category AS INT)"
    )
    job_name = "weighted_prevalence"
    draft = Draft(
        spark, f"{resolve_output_dir(spark, output_dir)}/{job_name}", job_name
    )
    saved_prevalence = draft.write("prevalence", tag_variant(prevalence, FULL), "csv")
    draft.publish(
        **sample.record,
        dataset_variant=FULL,
        interval_method="linearised error, Student's t on the logit scale",
        confidence_level=level,
    )
    return saved_prevalence.drop(VARIANT)


def survey_design_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    level: float = DEFAULT_LEVEL,
) -> DataFrame:
    """Estimate the population's mutually adjusted odds ratios, with design-based inference.

    Returns one row per term. Nothing is written unless the fit converges.
    """
    sample = _load_designed_sample(spark, data_dir)
    coefficients = sort_single_partition(sample.regression(level), "-odds_ratio")
    job_name = "survey_design_regression"
    draft = Draft(
        spark, f"{resolve_output_dir(spark, output_dir)}/{job_name}", job_name
    )
    saved_coefficients = draft.write(
        "coefficients", tag_variant(coefficients, FULL), "csv"
    )
    draft.publish(
        **sample.record,
        dataset_variant=FULL,
        feature_treatment="every feature as its number, neither centred nor scaled",
        confidence_level=level,
    )
    return saved_coefficients.drop(VARIANT)
