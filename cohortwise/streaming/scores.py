"""Streaming sinks for monitoring logged scores and serving scoring requests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cohortwise.functions.estimates import CONFUSION_COUNTS
from cohortwise.functions.sql import aggregate, derive, literal, project, utc_date
from cohortwise.operators.classifiers import Classifier
from cohortwise.operators.evaluation import (
    CALIBRATION_BINS,
    DEFAULT_THRESHOLD,
    IS_VALID_SCORE,
    calibration_bin_expr,
    zero_if_negligible,
)
from cohortwise.operators.requests import (
    validate_requests,
    fill_request_defaults,
    rejected_requests,
    score_requests,
)
from cohortwise.questionnaire import Questionnaire
from cohortwise.streaming.deduplication import deduplicate_stream
from cohortwise.streaming.sinks import AppendSink, UpsertSink

SCORED = "scored_requests"
REJECTED = "rejected_requests"


def build_daily_score_sink(scores_df: DataFrame, root: str) -> UpsertSink:
    """Build a sink for confusion counts and calibration per experiment and UTC date.

    Late scores are always included. The state stores each calibration bin's summed error, so a
    single aggregation produces all the metrics.
    """
    keys = ["experiment_id", "score_date"]
    prediction_expr = f"int(probability >= {literal(DEFAULT_THRESHOLD)})"
    prepared_df = derive(
        scores_df,
        score_date=utc_date("scored_at"),
        error=f"if({IS_VALID_SCORE}, probability - y_true, NULL)",
        bin=f"if({IS_VALID_SCORE}, {calibration_bin_expr()}, NULL)",
        outcome=f"if({IS_VALID_SCORE}, 2 * y_true + {prediction_expr}, NULL)",
    )
    gap_exprs = {
        f"gap_{i}": f"sum(if(bin = {i}, error, 0D))" for i in range(CALIBRATION_BINS)
    }
    daily_df = aggregate(
        prepared_df,
        keys,
        n="count(error)",
        rejected_rows="count_if(error IS NULL)",
        **{
            name: f"count_if(outcome = {code})"
            for code, name in enumerate(CONFUSION_COUNTS)
        },
        squared_error="avg(error * error)",
        **gap_exprs,
    )
    total_gap_expr = " + ".join(f"abs({column})" for column in gap_exprs)
    metrics_df = project(
        daily_df,
        *keys,
        "n",
        "rejected_rows",
        *CONFUSION_COUNTS,
        brier_score=zero_if_negligible("squared_error"),
        expected_calibration_error=zero_if_negligible(
            f"try_divide({total_gap_expr}, n)"
        ),
    )
    return UpsertSink(metrics_df, f"{root}/daily_scores", keys)


def build_request_sinks(
    requests_df: DataFrame,
    survey: Questionnaire,
    model: Classifier,
    defaults: Mapping[str, float],
    root: str,
) -> dict[str, AppendSink]:
    """Build sinks for scored and rejected requests, deduplicating retries by request id.

    A retry is routed to the same sink as the original, so each sink keeps only its own state.
    """
    validated_df = validate_requests(requests_df, survey)
    outputs = {
        SCORED: score_requests(
            fill_request_defaults(validated_df, survey, defaults), survey, model
        ),
        REJECTED: rejected_requests(validated_df),
    }
    return {
        name: AppendSink(deduplicate_stream(df, ["request_id"]), f"{root}/{name}")
        for name, df in outputs.items()
    }
