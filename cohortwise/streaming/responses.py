"""Streaming sinks for survey responses.

None of them uses a watermark, so late data is always included. The state is one packed key per
profile, or one row per site and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortwise.functions.estimates import percent
from cohortwise.functions.packing import BitPacker
from cohortwise.functions.sql import aggregate, derive, project, utc_date
from cohortwise.operators.validation import get_quarantined_responses
from cohortwise.operators.variants import FULL, UNIQUE, tag_variant, valid_responses
from cohortwise.questionnaire import Questionnaire
from cohortwise.streaming.deduplication import deduplicate_stream
from cohortwise.streaming.sinks import AppendSink, UpsertSink

QUARANTINE = "quarantine"


def build_validation_sinks(
    responses_df: DataFrame, survey: Questionnaire, root: str
) -> dict[str, AppendSink]:
    """Build the clean and quarantine sinks. Each response is routed to exactly one of them."""
    return {
        FULL: AppendSink(
            tag_variant(valid_responses(responses_df, survey), FULL), f"{root}/{FULL}"
        ),
        QUARANTINE: AppendSink(
            get_quarantined_responses(responses_df, survey), f"{root}/{QUARANTINE}"
        ),
    }


def build_unique_profile_sink(
    responses_df: DataFrame, survey: Questionnaire, root: str
) -> AppendSink:
    """Build a sink that appends the first occurrence of each valid profile."""
    packer = BitPacker(survey.answers)
    packed_df = project(valid_responses(responses_df, survey), **packer.pack())
    profiles_df = derive(deduplicate_stream(packed_df, packer.key), **packer.unpack())
    return AppendSink(
        tag_variant(profiles_df.selectExpr(*survey.answer_names), UNIQUE),
        f"{root}/{UNIQUE}",
    )


def build_monthly_prevalence_sink(
    responses_df: DataFrame, survey: Questionnaire, value_column: str, root: str
) -> UpsertSink:
    """Build a sink for prevalence and mean ``value_column`` per site and UTC interview month."""
    valid_df = valid_responses(responses_df, survey).filter(
        "site_id IS NOT NULL AND interviewed_at IS NOT NULL"
    )
    monthly_df = aggregate(
        derive(valid_df, month=f"trunc({utc_date('interviewed_at')}, 'month')"),
        ["site_id", "month"],
        n="count(*)",
        positives=f"count_if({survey.target} = 1)",
        mean=f"avg({value_column})",
    )
    metrics_df = project(
        monthly_df,
        "site_id",
        "substring_index(string(month), '-', 2) AS interview_month",
        "n",
        "positives",
        target_percent=percent("positives", "n"),
        **{f"{value_column}_mean": "mean"},
    )
    return UpsertSink(
        metrics_df, f"{root}/monthly_prevalence", ["site_id", "interview_month"]
    )
