"""Validate prediction requests, fill in defaults and score them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortwise.errors import DataValidationError
from cohortwise.functions.rules import is_valid_for
from cohortwise.functions.sql import (
    derive,
    literal,
    literal_array,
    is_in,
    union_by_name,
)
from cohortwise.operators.classifiers import Classifier
from cohortwise.operators.evaluation import DEFAULT_THRESHOLD
from cohortwise.questionnaire import Questionnaire

DISCLAIMER = "A statistical estimate from survey data. It is not a medical diagnosis."


def with_deduplicated_entries(
    df: DataFrame, column: str, survey: Questionnaire
) -> DataFrame:
    """Deduplicate an array of (feature, answer) entries, keeping the last entry per feature.

    Adds ``entries``, the original array or an empty one if null, and ``counted``, the last entry
    for each feature in feature order, with null for missing features.
    """
    last_entry = "get(entries, size(entries) - int(array_position(last_first, name)))"
    lookup = f"last_first -> transform({literal_array(survey.feature_names)}, name -> {last_entry})"
    entries_df = derive(df, entries=f"coalesce({column}, array())")
    # Wrapping in a single-element array stops the optimizer from repeating the reversal for every
    # feature and inlining the whole lookup wherever its result is used.
    return derive(
        entries_df,
        counted=f"explode(transform(array(reverse(entries.feature)), {lookup}))",
    )


def has_unknown_feature(survey: Questionnaire) -> str:
    return f"size(array_except(entries.feature, {literal_array(survey.feature_names)})) > 0"


def has_invalid_answer(survey: Questionnaire) -> str:
    is_valid = is_valid_for(survey.features, "entry.feature", "entry.answer")
    return f"exists(counted, entry -> entry IS NOT NULL AND NOT {is_valid})"


def validate_requests(
    requests_df: DataFrame,
    survey: Questionnaire,
    model_names: Sequence[str] | None = None,
    check_threshold: bool = True,
) -> DataFrame:
    """Add the ``counted`` entries and ``reason``, the first failed check or null if valid.

    The model name is only validated when ``model_names`` is given.
    """
    is_known_model = "true" if model_names is None else is_in("model_name", model_names)
    required = f"CAST({literal_array(survey.required_inputs)} AS ARRAY<STRING>)"
    rejection_rules = {
        "unknown_model": f"({is_known_model}) IS NOT TRUE",
        "unknown_feature": has_unknown_feature(survey),
        "missing_input": f"size(array_except({required}, entries.feature)) > 0",
        "invalid_value": has_invalid_answer(survey),
        "invalid_threshold": (
            "threshold NOT BETWEEN 0 AND 1" if check_threshold else "false"
        ),
    }
    branches = " ".join(
        f"WHEN {rule} THEN '{reason}'" for reason, rule in rejection_rules.items()
    )
    entries_df = with_deduplicated_entries(requests_df, "inputs", survey)
    return derive(entries_df, reason=f"CASE {branches} END").drop("entries")


def rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the invalid requests with their original columns and rejection ``reason``."""
    return validated_df.filter("reason IS NOT NULL").drop("counted")


def fill_request_defaults(
    validated_df: DataFrame, survey: Questionnaire, defaults: Mapping[str, float]
) -> DataFrame:
    """Return valid requests with one column per feature, defaulting and listing missing ones."""
    names = survey.feature_names
    return derive(
        validated_df.filter("reason IS NULL"),
        **{
            name: f"coalesce(counted[{index}].answer, {literal(defaults.get(name))})"
            for index, name in enumerate(names)
        },
        defaulted_features=f"filter({literal_array(names)}, (name, i) -> counted[i] IS NULL)",
        defaulted_count="size(counted) - size(array_compact(counted))",
    ).drop("counted", "reason", "inputs")


def fill_request_defaults_long(
    validated_df: DataFrame, survey: Questionnaire, defaults: Mapping[str, float]
) -> DataFrame:
    """Return valid requests in long format, with defaults for missing features.

    The output columns are ``request_id``, ``variable``, ``value`` and ``defaulted``.
    """
    names = survey.feature_names
    defaults_array = f"CAST({literal_array(map(defaults.get, names))} AS ARRAY<DOUBLE>)"
    return (
        validated_df.filter("reason IS NULL")
        .selectExpr("request_id", "posexplode(counted.answer) AS (place, entered)")
        .selectExpr(
            "request_id",
            f"{literal_array(names)}[place] AS variable",
            f"coalesce(entered, {defaults_array}[place]) AS value",
            "entered IS NULL AS defaulted",
        )
    )


def score_requests(
    filled_df: DataFrame, survey: Questionnaire, model: Classifier
) -> DataFrame:
    """Add the model's ``probability`` and the ``classification`` at the request's threshold."""
    if set(model.features) != set(survey.feature_names):
        mismatched = sorted(set(model.features) ^ set(survey.feature_names))
        raise DataValidationError(
            f"The model and the profile differ in the features {mismatched}."
        )
    threshold = f"coalesce(threshold, {literal(DEFAULT_THRESHOLD)})"
    return derive(
        model.score(derive(filled_df, threshold=threshold)),
        classification="int(probability >= threshold)",
        notice=literal(DISCLAIMER),
    )


def score_by_named_model(
    filled_df: DataFrame, survey: Questionnaire, models: Mapping[str, Classifier]
) -> DataFrame:
    """Score each request with the model specified by its ``model_name``."""
    scored_dfs = (
        score_requests(filled_df.filter(f"model_name = {literal(name)}"), survey, model)
        for name, model in models.items()
    )
    return union_by_name(scored_dfs)
