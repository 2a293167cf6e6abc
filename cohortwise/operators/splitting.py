"""Train/test splits and cross-validation folds grouped by feature vector, and leakage checks."""

from __future__ import annotations

import numbers
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cohortwise.errors import DataValidationError, InvalidParameterError
from cohortwise.functions.packing import BitPacker
from cohortwise.functions.rules import as_number
from cohortwise.functions.sql import (
    aggregate,
    derive,
    literal_array,
    number_array,
    is_in,
    project,
)
from cohortwise.operators.sampling import (
    DEFAULT_SEED,
    exact_sample_predicate,
    random_key_expr,
)
from cohortwise.operators.validation import require_both_classes, require_columns
from cohortwise.operators.variants import count_vectors, profiles
from cohortwise.questionnaire import Questionnaire
from cohortwise.workspace import checkpoint

TRAIN = "train"
TEST = "test"
VALIDATION = "validation"
TEST_FRACTION = 0.2
BUCKETS_PER_STRATUM = 1024

_MIXED_CLASS_STRATUM = 0


def require_share(share: float) -> float:
    if not isinstance(share, numbers.Real) or not 0 < share < 1:
        raise InvalidParameterError(
            f"A share lies strictly between 0 and 1, not {share!r}."
        )
    return share


def holdout_fractions(test_fraction: float = TEST_FRACTION) -> dict[str, float]:
    return {TRAIN: 1 - require_share(test_fraction), TEST: test_fraction}


def fold_fractions(num_folds: int) -> dict[str, float]:
    """Return equal fractions for folds named "1", "2" and so on."""
    if not isinstance(num_folds, int) or num_folds < 2:
        raise InvalidParameterError(
            f"Cross-validation needs at least two folds, not {num_folds!r}."
        )
    return {str(fold): 1 / num_folds for fold in range(1, num_folds + 1)}


@dataclass(frozen=True)
class Split:
    """Feature vectors labeled by split (``side``), with (negatives, positives) counts per split.

    For a held-out vector, ``seen_in_training`` indicates whether it is also in the training set.
    """

    survey: Questionnaire
    vectors: DataFrame
    class_sizes: dict[str, tuple[int, int]]
    shares: Mapping[str, float]
    seed: int

    def size(self, *splits: str) -> int:
        """Return the row count of the given splits, or of all splits if none are given."""
        return sum(sum(self.class_sizes[split]) for split in splits or self.class_sizes)

    def on(self, *splits: str) -> DataFrame:
        return self.vectors.filter(is_in("side", splits)) if splits else self.vectors

    def profiles(self, *splits: str) -> DataFrame:
        return profiles(self.on(*splits), self.survey)

    def require_no_leakage(self) -> None:
        """Raise if a feature vector appears in more than one split."""
        overlap_count = find_overlapping_vectors(
            self.vectors, BitPacker(self.survey.features).key
        ).count()
        if overlap_count:
            raise DataValidationError(
                f"{overlap_count} feature vectors are on more than one side."
            )

    def record(self) -> dict:
        """Return the train/test split metadata stored in a manifest."""
        return {
            "seed": self.seed,
            "source_rows": self.size(),
            "train_rows": self.size(TRAIN),
            "test_rows": self.size(TEST),
            "actual_test_share": self.size(TEST) / self.size(),
            "class_sizes": self.class_sizes,
        }


def _assign_buckets(bucket_sizes: np.ndarray, fractions: np.ndarray) -> np.ndarray:
    """Greedily assign each bucket to the split with the largest deficit in the bucket's classes.

    Mixed-class buckets are assigned first, and larger buckets before smaller ones, so that small
    single-class buckets can correct any remaining imbalance.
    """
    bucket_weights = bucket_sizes / bucket_sizes.sum(axis=0)
    is_single_class = (
        np.arange(len(bucket_sizes)) // BUCKETS_PER_STRATUM != _MIXED_CLASS_STRATUM
    )
    deficits = np.zeros((len(fractions), bucket_sizes.shape[1]))
    assignments = np.zeros(len(bucket_sizes), dtype=int)
    for bucket in np.lexsort((-bucket_weights.sum(axis=1), is_single_class)):
        deficits += np.outer(fractions, bucket_weights[bucket])
        assignments[bucket] = np.argmax(deficits @ bucket_weights[bucket])
        deficits[assignments[bucket]] -= bucket_weights[bucket]
    return assignments


def grouped_split(
    vectors: DataFrame,
    survey: Questionnaire,
    fractions: Mapping[str, float] | None = None,
    seed: int = DEFAULT_SEED,
    stratify: bool = True,
) -> Split:
    """Assign each feature vector to one split (``side``), stratified by class.

    A seeded hash maps vectors to a fixed number of buckets, stratified by the classes they occur
    with. Only bucket sizes are collected to the driver for assignment. The vectors are not
    shuffled, so a hot key covering a third of the rows only produces a large bucket. Without
    ``stratify``, only total row counts are balanced. Using the result reads ``vectors`` again, so
    materialize it first.
    """
    fractions = fractions or holdout_fractions()
    if abs(sum(map(require_share, fractions.values())) - 1) > 1e-9:
        raise InvalidParameterError(
            f"The shares of the sides must add up to 1: {dict(fractions)}."
        )
    hash_expr = random_key_expr(
        BitPacker(survey.features).key, seed, "split " + " ".join(fractions)
    )
    stratum_expr = f"CASE WHEN positives = 0 THEN 1 WHEN negatives = 0 THEN 2 ELSE {_MIXED_CLASS_STRATUM} END"
    bucket_expr = f"int(pmod({hash_expr}, {BUCKETS_PER_STRATUM}))"
    if stratify:
        bucket_expr = f"{bucket_expr} + {BUCKETS_PER_STRATUM} * {stratum_expr}"
    counts = aggregate(
        derive(vectors, lot=bucket_expr),
        ["lot"],
        negatives="sum(negatives)",
        positives="sum(positives)",
    ).toArrow()
    bucket_sizes = np.zeros((3 * BUCKETS_PER_STRATUM, 2), dtype=np.int64)
    bucket_sizes[counts["lot"].to_numpy()] = np.c_[
        counts["negatives"], counts["positives"]
    ]
    require_both_classes(*bucket_sizes.sum(axis=0))
    sizes_to_balance = (
        bucket_sizes if stratify else bucket_sizes.sum(axis=1, keepdims=True)
    )
    assignments = _assign_buckets(sizes_to_balance, np.array(list(fractions.values())))
    split_expr = (
        f"{literal_array(fractions)}[{number_array(assignments, 'INT')}[{bucket_expr}]]"
    )
    return Split(
        survey,
        derive(vectors, side=split_expr, seen_in_training="false"),
        {
            name: tuple(bucket_sizes[assignments == i].sum(axis=0).tolist())
            for i, name in enumerate(fractions)
        },
        fractions,
        seed,
    )


def random_split(
    df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    id_col: str = "response_id",
) -> DataFrame:
    """Add ``side`` by sampling rows stratified on ``target``. Duplicates may span both splits."""
    require_share(test_fraction)
    in_test = exact_sample_predicate(
        df,
        random_key_expr([id_col], seed, "random split"),
        lambda sizes: {
            target: round(test_fraction * size) for target, size in sizes.items()
        },
        stratum="target",
    )
    return derive(df, side=f"if({in_test}, '{TEST}', '{TRAIN}')")


def row_level_split(
    packed_df: DataFrame,
    survey: Questionnaire,
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Apply `random_split` to rows with a packed key, then count by feature vector and split."""
    fractions = holdout_fractions(test_fraction)
    vector_counts = count_vectors(
        random_split(packed_df, test_fraction, seed),
        survey,
        test_negatives=f"count_if(side = '{TEST}' AND target = 0)",
        test_positives=f"count_if(side = '{TEST}' AND target = 1)",
    )
    train_values = f"'{TRAIN}', negatives - test_negatives, positives - test_positives"
    test_values = f"'{TEST}', test_negatives, test_positives"
    vectors = checkpoint(vector_counts).selectExpr(
        *BitPacker(survey.features).key,
        "negative_id",
        "positive_id",
        "negatives + positives > test_negatives + test_positives AS seen_in_training",
        f"stack(2, {train_values}, {test_values}) AS (side, negatives, positives)",
    )
    sizes_df = aggregate(
        vectors, ["side"], negatives="sum(negatives)", positives="sum(positives)"
    )
    observed_sizes = {
        row.side: (row.negatives, row.positives) for row in sizes_df.collect()
    }
    class_sizes = {split: observed_sizes.get(split, (0, 0)) for split in fractions}
    return Split(
        survey,
        vectors.filter("negatives + positives > 0"),
        class_sizes,
        fractions,
        seed,
    )


def find_overlapping_vectors(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct values of ``key`` that appear in more than one split (``side``)."""
    flagged_df = aggregate(df, key, shared="min(xxhash64(side)) != max(xxhash64(side))")
    return flagged_df.filter("shared").drop("shared")


def leakage_report(
    train_df: DataFrame, test_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return a one-row report of train/test feature vector overlap, using null-safe equality."""
    for df in (train_df, test_df):
        require_columns(df, features)
    feature_exprs = {name: as_number(name) for name in features}
    combined_df = project(train_df, **feature_exprs, tested="0").union(
        project(test_df, **feature_exprs, tested="1")
    )
    vectors = aggregate(
        combined_df, features, in_train="sum(1 - tested)", in_test="sum(tested)"
    )
    report = aggregate(
        vectors,
        train_rows="coalesce(sum(in_train), 0)",
        test_rows="coalesce(sum(in_test), 0)",
        overlapping_vectors="count_if(in_train > 0 AND in_test > 0)",
    )
    return derive(report, status="if(overlapping_vectors > 0, 'FAIL', 'PASS')")
