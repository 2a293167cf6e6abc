"""Export of the cleaned and deduplicated survey dataset variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators.variants import (
    FULL,
    UNIQUE,
    tag_variant,
    valid_responses,
    variant_sizes,
)
from cohortwise.plans.exports.study import ExportOptions, Study
from cohortwise.questionnaire import HEALTH_SURVEY


def prepare_dataset_variants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Validate the responses, publish both clean variants, and report the rows dropped per step.

    Invalid responses are quarantined along with the columns that failed validation. The raw input
    is not modified.
    """
    study = Study.of_tables(spark, data_dir, output_dir, options)
    unique_profiles = study.profiles.selectExpr(
        "response_id", "copies", *HEALTH_SURVEY.answer_names
    )
    draft = study.draft("variants", "prepare_dataset_variants")
    draft.write_all(
        {
            FULL: tag_variant(valid_responses(study.responses, HEALTH_SURVEY), FULL),
            UNIQUE: tag_variant(unique_profiles, UNIQUE),
            "sizes": variant_sizes(study.patterns, HEALTH_SURVEY),
        }
    )
    stats = study.facts
    release = study.publish(
        draft,
        stats.valid_rows,
        dropped_invalid_rows=stats.invalid_rows,
        dropped_duplicate_rows=stats.valid_rows - stats.distinct_profiles,
    )
    return release.table("sizes")
