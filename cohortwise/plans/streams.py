"""Jobs that update tables incrementally as rows arrive.

Each job processes the available data and returns its table. When rerun with the same
``output_dir``, it resumes where it stopped and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.sql import project, utc_date
from cohortwise.operators.classifiers import LOGISTIC_REGRESSION, train_logistic
from cohortwise.operators.experiment import compute_default_answers
from cohortwise.operators.variants import UNIQUE, VARIANT, profiles
from cohortwise.plans.inputs import read_unique_vectors
from cohortwise.questionnaire import HEALTH_SURVEY
from cohortwise.sources.model_store import open_models, save_models
from cohortwise.sources.profile_store import ProfileStore
from cohortwise.sources.releases import Release
from cohortwise.sources.tables import read_responses, read_stream
from cohortwise.streaming import responses, scores
from cohortwise.streaming.sinks import process_available_data
from cohortwise.workspace import concurrently, resolve_output_dir


def stream_validate_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid responses to the clean table and invalid ones to the quarantine table.

    Return the quarantined responses with their missing or invalid columns. The stored quarantine
    table also retains their answers.
    """
    stream_df = read_stream(spark, data_dir, "survey_responses")
    sinks = responses.build_validation_sinks(
        stream_df, HEALTH_SURVEY, resolve_output_dir(spark, output_dir)
    )
    process_available_data(sinks.values())
    quarantine_df = sinks[responses.QUARANTINE].read()
    return quarantine_df.selectExpr(
        "response_id", "site_id", "missing_columns", "invalid_columns", "fault_count"
    )


def stream_unique_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the deduplicated modelling table by appending each valid profile once.

    Duplicates are dropped however late they arrive, so the table matches the unique variant built
    in batch mode.
    """
    stream_df = read_stream(spark, data_dir, "survey_responses")
    root = resolve_output_dir(spark, output_dir)
    sink = responses.build_unique_profile_sink(stream_df, HEALTH_SURVEY, root)
    process_available_data([sink])
    return sink.read().drop(VARIANT)


def stream_monthly_prevalence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the prevalence and mean body mass index per site and interview month.

    Valid responses are grouped by the UTC month of the interview, however late they arrive.
    """
    stream_df = read_stream(spark, data_dir, "survey_responses")
    root = resolve_output_dir(spark, output_dir)
    sink = responses.build_monthly_prevalence_sink(
        stream_df, HEALTH_SURVEY, "bmi", root
    )
    process_available_data([sink])
    return sink.read()


def stream_score_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each experiment's daily confusion counts and calibration as its scores arrive.

    Scores are grouped by UTC date, however late they arrive. Invalid rows are counted as rejected.
    """
    stream_df = read_stream(spark, data_dir, "holdout_scores")
    sink = scores.build_daily_score_sink(
        stream_df, resolve_output_dir(spark, output_dir)
    )
    process_available_data([sink])
    return sink.read()


def _store_serving_model(spark: SparkSession, data_dir: str, root: str) -> None:
    """Build and save a logistic classifier and default answers from all distinct profiles."""
    profiles_df = profiles(read_unique_vectors(spark, data_dir), HEALTH_SURVEY)
    model, defaults = concurrently(
        spark,
        {
            "model": lambda: train_logistic(profiles_df, HEALTH_SURVEY.feature_names),
            "defaults": lambda: compute_default_answers(profiles_df, HEALTH_SURVEY),
        },
    ).values()
    metadata = {VARIANT: UNIQUE, "default_profile": defaults}
    save_models(
        spark, root, {LOGISTIC_REGRESSION: model}, metadata, job="stream_score_requests"
    )


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming requests with the stored logistic classifier, deduplicating retries.

    The model and the default answers are built from all distinct profiles on the first run.
    Scored and rejected requests are written to separate tables.
    """
    output_root = resolve_output_dir(spark, output_dir)
    model_root = f"{output_root}/serving_model"
    if not Release.find(spark, model_root):
        _store_serving_model(spark, data_dir, model_root)
    store = open_models(spark, model_root)
    sinks = scores.build_request_sinks(
        read_stream(spark, data_dir, "profile_requests"),
        HEALTH_SURVEY,
        store.models[LOGISTIC_REGRESSION],
        store.metadata["default_profile"],
        output_root,
    )
    process_available_data(sinks.values())
    scored_df = sinks[scores.SCORED].read()
    rejected_df = sinks[scores.REJECTED].read()
    return scored_df.selectExpr(
        "request_id",
        "true AS accepted",
        "defaulted_count",
        "probability",
        "classification",
    ).unionByName(
        project(rejected_df, "request_id", accepted="false"), allowMissingColumns=True
    )


def merge_profile_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge responses into the profile store, batched by UTC year received, and return its rows.

    The last batch is replayed to simulate a lost acknowledgement; the merge is idempotent, so the
    store skips it. A rerun adds any newly arrived responses, regardless of year.
    """
    responses_df = read_responses(spark, data_dir)
    store = ProfileStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/profile_store", HEALTH_SURVEY
    )
    year_rows = (
        project(responses_df, year=f"year({utc_date('received_at')})")
        .distinct()
        .collect()
    )
    years = sorted(row.year for row in year_rows)
    for year in [*years, *years[-1:]]:
        start, end = (
            f"TIMESTAMP '{bound:04d}-01-01 00:00:00Z'" for bound in (year, year + 1)
        )
        batch_df = responses_df.filter(
            f"received_at >= {start} AND received_at < {end}"
        )
        store.merge(f"received in {year}", batch_df)
    if not years:
        store.merge("no responses", responses_df)
    return store.read()
