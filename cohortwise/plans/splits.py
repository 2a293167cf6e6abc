"""Train/test splitting, leakage audits of recorded splits, and class balancing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.packing import BitPacker
from cohortwise.functions.sql import aggregate, derive, project
from cohortwise.operators import leakage, sampling
from cohortwise.operators.importance import SAMPLE_ROWS
from cohortwise.operators.joins import lookup_join
from cohortwise.operators.sampling import DEFAULT_SEED, OVERSAMPLE, UNDERSAMPLE
from cohortwise.operators.splitting import (
    TEST,
    TEST_FRACTION,
    TRAIN,
    grouped_split,
    holdout_fractions,
    random_split,
)
from cohortwise.operators.variants import (
    BALANCED,
    UNIQUE,
    pack_responses,
    profiles,
    tag_variant,
    unpack_features,
)
from cohortwise.plans.inputs import read_unique_vectors
from cohortwise.questionnaire import HEALTH_SURVEY
from cohortwise.sources.releases import Draft
from cohortwise.sources.tables import read_responses, read_table
from cohortwise.workspace import checkpoint, concurrently, resolve_output_dir

_VECTOR_KEY = BitPacker(HEALTH_SURVEY.features).key


def grouped_stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    stratify: bool = True,
) -> DataFrame:
    """Split the distinct profiles, stratified by class and grouped by feature vector.

    The train and test tables are published only if the leakage check passes.
    """
    fractions = holdout_fractions(test_fraction)
    vectors = read_unique_vectors(spark, data_dir)
    split = grouped_split(vectors, HEALTH_SURVEY, fractions, seed, stratify)
    draft = Draft(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/split",
        "grouped_stratified_split",
    )

    def write_side(side: str) -> None:
        side_df = split.profiles(side).select(
            "response_id", "group_id", *HEALTH_SURVEY.answer_names
        )
        draft.write(side, tag_variant(side_df, UNIQUE))

    write_tasks = {side: partial(write_side, side) for side in fractions}
    concurrently(spark, {**write_tasks, "check": split.require_no_leakage})
    draft.publish(**split.record(), stratified=stratify, leakage_check="PASS")
    return split.profiles().selectExpr("response_id", "target", "group_id", "side")


def stratified_random_split(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split all valid responses, stratified by class without grouping, and flag leaked test rows.

    Duplicates are assigned independently, so they can appear in both train and test. ``group_id``
    is the lowest response id of each feature vector. Use this split only to measure leakage.
    """
    packed_df = checkpoint(
        pack_responses(read_responses(spark, data_dir), HEALTH_SURVEY)
    )
    split_df = random_split(packed_df, test_fraction, seed)
    duplicate_vectors_df = aggregate(
        split_df,
        _VECTOR_KEY,
        size="count(*)",
        first_id="min(response_id)",
        trained=f"bool_or(side = '{TRAIN}')",
    ).filter("size > 1")
    return project(
        lookup_join(split_df, duplicate_vectors_df.drop("size"), _VECTOR_KEY),
        "response_id",
        "target",
        "coalesce(first_id, response_id) AS group_id",
        "side",
        seen_in_training=f"if(side = '{TEST}', trained IS TRUE, NULL)",
    )


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each recorded split for feature vectors that occur in both train and test.

    Members are the distinct listed responses that exist in the survey, valid or not. A split fails
    if any vector overlaps, regardless of the split's name.
    """
    members_df = read_table(spark, data_dir, "split_members")
    return leakage.audit_splits(
        members_df, read_responses(spark, data_dir), HEALTH_SURVEY
    )


def seen_in_training_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each test row of the recorded splits whose feature vector also occurs in training.

    Also count the matching training rows and their positives, which the model could have memorised.
    """
    members_df = read_table(spark, data_dir, "split_members")
    return leakage.training_matches(
        members_df, read_responses(spark, data_dir), HEALTH_SURVEY
    )


def _rebalance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    method: str,
    seed: int,
    job: str,
) -> DataFrame:
    """Publish the balanced training set and return the number of copies of each profile."""
    split = grouped_split(
        read_unique_vectors(spark, data_dir), HEALTH_SURVEY, seed=seed
    )
    columns = ["response_id", "target", "side"]
    train_df = split.profiles(TRAIN).selectExpr(*columns, *_VECTOR_KEY)
    balanced = sampling.balance_classes(
        train_df, method, seed, split.class_sizes[TRAIN]
    )
    copy_counts_df = checkpoint(balanced.rows)
    resampled_df = unpack_features(
        sampling.explode_copies(copy_counts_df), HEALTH_SURVEY
    ).selectExpr(
        "response_id", *HEALTH_SURVEY.feature_names, f"target AS {HEALTH_SURVEY.target}"
    )
    draft = Draft(spark, f"{resolve_output_dir(spark, output_dir)}/{method}", job)
    draft.write(BALANCED, tag_variant(resampled_df, BALANCED))
    draft.publish(
        seed=seed, classes_before=balanced.before, classes_after=balanced.after
    )
    test_df = derive(split.profiles(TEST).selectExpr(*columns), copies="1")
    return copy_counts_df.selectExpr(*columns, "copies").union(test_df)


def undersample_majority(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Undersample the majority class in the training set; the test set is unchanged.

    Return one row per distinct profile, with its side and ``copies`` (0 if dropped). The resulting
    class counts are exactly equal, and the balanced rows are published.
    """
    return _rebalance(
        spark, data_dir, output_dir, UNDERSAMPLE, seed, "undersample_majority"
    )


def oversample_minority(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Oversample the minority class in the training set; the test set is unchanged.

    Return one row per distinct profile, with its side and number of ``copies``. The resulting
    class counts are exactly equal, and the balanced rows are published.
    """
    return _rebalance(
        spark, data_dir, output_dir, OVERSAMPLE, seed, "oversample_minority"
    )


def seeded_profile_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = SAMPLE_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag a reproducible random sample of exactly ``size`` profiles for expensive diagnostics.

    Return one row per distinct profile. Sampling is uniform, regardless of duplicate counts.
    """
    profiles_df = profiles(read_unique_vectors(spark, data_dir), HEALTH_SURVEY)
    return sampling.mark_sample(
        profiles_df.selectExpr("response_id", "target"), size, seed
    )
