"""Input table schemas and readers. Each table is stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortwise.errors import DataLoadError
from cohortwise.operators.validation import require_columns, require_numeric
from cohortwise.questionnaire import HEALTH_SURVEY, Questionnaire
from cohortwise.storage import Storage

_ANSWERS_DDL = ", ".join(
    f"{v.name} {'int' if v.allowed else 'double'}" for v in HEALTH_SURVEY.answers
)
_ENTRIES_TYPE = "array<struct<feature: string, answer: double>>"

SCHEMAS = {
    "survey_responses": (
        "response_id bigint, site_id bigint, survey_year int, interviewed_at timestamp, "
        f"received_at timestamp, {_ANSWERS_DDL}"
    ),
    "response_design": (
        "response_id bigint, sampling_weight double, stratum_id bigint, unit_id bigint"
    ),
    "survey_files": (
        "file_id bigint, file_name string, site_id bigint, received_at timestamp, csv_text string"
    ),
    "profile_requests": (
        "request_id bigint, site_id bigint, requested_at timestamp, model_name string, "
        f"threshold double, inputs {_ENTRIES_TYPE}"
    ),
    "probability_questions": (
        "question_id bigint, asked_at timestamp, dataset_variant string, target_value int, "
        f"conditions {_ENTRIES_TYPE}"
    ),
    "experiments": (
        "experiment_id bigint, model_name string, split_name string, training_strategy string, "
        "threshold double, started_at timestamp"
    ),
    "split_members": "response_id bigint, split_name string, side string",
    "holdout_scores": (
        "experiment_id bigint, response_id bigint, y_true int, probability double, "
        "scored_at timestamp"
    ),
    "codebook": (
        "variable_name string, display_name string, analytical_type string, variable_role string, "
        "allowed_values array<int>, min_value double, min_excluded boolean, max_value double, "
        "integer_only boolean, unit_name string"
    ),
    "code_labels": "variable_name string, answer_code int, code_label string",
    "survey_sites": "site_id bigint, site_name string, area_name string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _require_existing_path(spark: SparkSession, path: str) -> str:
    if not Storage(spark, path).exists(path):
        raise DataLoadError(f"There is no table at {path}.")
    return path


def read_with_stored_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read any table in ``data_dir`` using the schema stored in its Parquet files."""
    return spark.read.parquet(_require_existing_path(spark, table_path(data_dir, name)))


def _validated_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Check that a table has all its declared columns and return its path.

    Reading with an explicit schema would otherwise silently fill missing columns with nulls.
    """
    try:
        stored_df = read_with_stored_schema(spark, data_dir, name)
    except AnalysisException as error:
        # Treat a directory with no data files yet as an empty table.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    else:
        require_columns(stored_df, StructType.fromDDL(SCHEMAS[name]).names)
    return table_path(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        _validated_table_path(spark, data_dir, name)
    )


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_responses")


def read_schema_checked_responses(
    spark: SparkSession, path: str, survey: Questionnaire = HEALTH_SURVEY
) -> DataFrame:
    """Read responses with their stored schema, raising on missing or non-numeric answer columns."""
    responses_df = spark.read.parquet(_require_existing_path(spark, path))
    require_numeric(responses_df, ["response_id", *survey.answer_names])
    return responses_df


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream. Files added to its directory later become new micro-batches."""
    path = _validated_table_path(spark, data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts only directories and globs, so match a single file with a glob.
    return reader.parquet(
        path if Storage(spark, path).is_folder(path) else f"{path[:-1]}[t]"
    )
