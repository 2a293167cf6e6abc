"""The three dataset variants of a survey, all derived from one table of distinct feature vectors.

``raw_v1`` contains every response, ``full_clean_v1`` the responses whose answers are all valid,
and ``unique_profile_v1`` the valid responses deduplicated by profile (features plus target).
Duplicates are stored as a count, so even a profile covering a third of the survey is a single row
after the first shuffle, and the variants differ only in their row weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortwise.functions.estimates import percent
from cohortwise.functions.packing import BitPacker
from cohortwise.functions.rules import all_valid, nan_to_null
from cohortwise.functions.sql import (
    aggregate,
    array_of,
    derive,
    literal,
    project,
    struct_of,
)
from cohortwise.questionnaire import Questionnaire

RAW = "raw_v1"
FULL = "full_clean_v1"
UNIQUE = "unique_profile_v1"
BALANCED = "balanced_train_v1"
CLEAN_VARIANTS = (FULL, UNIQUE)
ALL_VARIANTS = (RAW, FULL, UNIQUE)
VARIANT = "dataset_variant"

# Frequency weight of a `profiles` or `answer_patterns` row in each variant.
VARIANT_WEIGHTS = {
    RAW: "copies",
    FULL: "if(is_valid, copies, 0L)",
    UNIQUE: "if(is_valid, 1L, 0L)",
}


def valid_responses(responses: DataFrame, survey: Questionnaire) -> DataFrame:
    return responses.filter(all_valid(responses, survey.answers))


def filter_invalid_responses(responses: DataFrame, survey: Questionnaire) -> DataFrame:
    return responses.filter(f"{all_valid(responses, survey.answers)} IS NOT TRUE")


def pack_responses(
    responses: DataFrame, survey: Questionnaire, *extra_cols: str
) -> DataFrame:
    """Project valid responses to ``response_id``, ``extra_cols``, ``target`` and the packed key."""
    return project(
        valid_responses(responses, survey),
        "response_id",
        *extra_cols,
        target=f"int({survey.target})",
        **BitPacker(survey.features).pack(),
    )


def count_vectors(
    packed_df: DataFrame, survey: Questionnaire, **extra_aggs: str
) -> DataFrame:
    """Aggregate `pack_responses` output into the `feature_vectors` schema, plus ``extra_aggs``."""
    return aggregate(
        packed_df,
        BitPacker(survey.features).key,
        negatives="sum(1 - target)",
        positives="sum(target)",
        negative_id="min(if(target = 0, response_id, NULL))",
        positive_id="min(if(target = 1, response_id, NULL))",
        **extra_aggs,
    )


def feature_vectors(responses: DataFrame, survey: Questionnaire) -> DataFrame:
    """Aggregate valid responses to one row per feature vector, keyed by its packed answers.

    ``negatives`` and ``positives`` are the response counts per class; ``negative_id`` and
    ``positive_id`` are the minimum response ID per class.
    """
    return count_vectors(pack_responses(responses, survey), survey)


def deduplicate_profiles(vectors: DataFrame) -> DataFrame:
    """Cap class counts at 1 so that each profile counts once, as in the unique variant."""
    return derive(
        vectors, negatives="least(negatives, 1L)", positives="least(positives, 1L)"
    )


def unpack_features(vectors: DataFrame, survey: Questionnaire) -> DataFrame:
    """Restore the feature columns from the packed key."""
    return derive(vectors, **BitPacker(survey.features).unpack())


def profiles(vectors: DataFrame, survey: Questionnaire) -> DataFrame:
    """Explode feature vectors to one row per observed class, with all answers as columns.

    ``copies`` is the profile's response count and ``response_id`` its minimum response ID;
    ``group_id`` is the minimum response ID across the whole feature vector.
    """
    single_class_cases = (
        "CASE WHEN positives = 0 THEN array(0) WHEN negatives = 0 THEN array(1)"
    )
    exploded_df = derive(
        vectors, target=f"explode({single_class_cases} ELSE array(0, 1) END)"
    )
    return derive(
        exploded_df,
        response_id="if(target = 1, positive_id, negative_id)",
        group_id="least(negative_id, positive_id)",
        copies="if(target = 1, positives, negatives)",
        is_valid="true",
        **{survey.target: "target"},
        **BitPacker(survey.features).unpack(),
    ).drop("negatives", "positives", "negative_id", "positive_id")


def valid_profiles(responses: DataFrame, survey: Questionnaire) -> DataFrame:
    return profiles(feature_vectors(responses, survey), survey)


def combine_answer_patterns(
    vectors: DataFrame, invalid_df: DataFrame, survey: Questionnaire
) -> DataFrame:
    """Combine feature vectors and invalid responses into the `answer_patterns` schema."""
    invalid_patterns = aggregate(
        project(
            invalid_df, "response_id", **nan_to_null(invalid_df, survey.answer_names)
        ),
        survey.answer_names,
        response_id="min(response_id)",
        copies="count(*)",
        is_valid="false",
    )
    return (
        profiles(vectors, survey)
        .selectExpr(*invalid_patterns.columns)
        .union(invalid_patterns)
    )


def answer_patterns(responses: DataFrame, survey: Questionnaire) -> DataFrame:
    """Return one row per distinct combination of answers, valid or not; missing answers are null.

    Each row also has the minimum ``response_id``, the response count ``copies`` and ``is_valid``.
    """
    return combine_answer_patterns(
        feature_vectors(responses, survey),
        filter_invalid_responses(responses, survey),
        survey,
    )


def tag_variant(df: DataFrame, variant: str) -> DataFrame:
    """Add the variant name as a column, so that the table is self-describing downstream."""
    return derive(df, **{VARIANT: literal(variant)})


def variant_sizes(patterns: DataFrame, survey: Questionnaire) -> DataFrame:
    """Return each variant's row count, rows dropped from the previous one, and percent positive."""
    agg_exprs = {}
    for variant, weight in VARIANT_WEIGHTS.items():
        agg_exprs[variant] = f"coalesce(sum({weight}), 0)"
        agg_exprs[f"{variant}_positives"] = (
            f"coalesce(sum(if({survey.target} = 1, {weight}, 0)), 0)"
        )
    report_expr = array_of(
        struct_of(
            dataset_variant=literal(variant),
            row_count=variant,
            dropped_rows=f"{previous} - {variant}",
            positives=f"{variant}_positives",
            target_percent=percent(f"{variant}_positives", variant),
        )
        for previous, variant in zip((RAW, *ALL_VARIANTS), ALL_VARIANTS)
    )
    return aggregate(patterns, **agg_exprs).selectExpr(f"inline({report_expr})")
