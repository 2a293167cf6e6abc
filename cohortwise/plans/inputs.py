"""Readers for the health survey inputs shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import variants
from cohortwise.operators.evaluation import filter_valid_scores
from cohortwise.questionnaire import HEALTH_SURVEY
from cohortwise.sources.tables import read_responses, read_table
from cohortwise.workspace import checkpoint


def read_labelled_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read responses with a valid outcome, renamed to ``target``. Other answers are not validated."""
    responses = read_responses(spark, data_dir).filter(
        f"{HEALTH_SURVEY.target} IN (0, 1)"
    )
    return responses.withColumnRenamed(HEALTH_SURVEY.target, "target")


def read_valid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read responses whose answers are all valid, with the outcome renamed to ``target``."""
    responses = variants.valid_responses(read_responses(spark, data_dir), HEALTH_SURVEY)
    return responses.withColumnRenamed(HEALTH_SURVEY.target, "target")


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct valid profiles, with their occurrence counts in ``copies``."""
    return variants.valid_profiles(read_responses(spark, data_dir), HEALTH_SURVEY)


def read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature vectors of valid responses with their class counts, checkpointed for reuse."""
    return checkpoint(
        variants.feature_vectors(read_responses(spark, data_dir), HEALTH_SURVEY)
    )


def read_unique_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the checkpointed feature vectors of the deduplicated variant, used for model training."""
    return variants.deduplicate_profiles(read_vectors(spark, data_dir))


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holdout scores that have a valid label and a probability in [0, 1]."""
    return filter_valid_scores(read_table(spark, data_dir, "holdout_scores"))
