"""Train models on the training subsets of a split and evaluate them on the held-out subset."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame

from cohortwise.errors import DataValidationError
from cohortwise.functions.digests import set_digest
from cohortwise.functions.packing import BitPacker
from cohortwise.functions.sql import aggregate, derive, literal, project
from cohortwise.operators.categories import typical_values
from cohortwise.operators.cells import count_values
from cohortwise.operators.classifiers import (
    GRADIENT_BOOSTING,
    LOGISTIC_REGRESSION,
    MODEL_NAMES,
    RANDOM_FOREST,
    Classifier,
    TreeSettings,
    TreeTrainer,
    logistic_spec,
    score_with_models,
    train_logistic,
    train_logistic_classifiers,
)
from cohortwise.operators.evaluation import DEFAULT_THRESHOLD, METRICS, Ranking
from cohortwise.operators.sampling import UNDERSAMPLE, balance_classes
from cohortwise.operators.splitting import TEST, Split, grouped_split, holdout_fractions
from cohortwise.operators.variants import UNIQUE
from cohortwise.questionnaire import Questionnaire
from cohortwise.workspace import checkpoint, concurrently, locked_cached_property


def compute_default_answers(df: DataFrame, survey: Questionnaire) -> dict[str, float]:
    """Return each feature's typical value in ``df``, used as the default if a request omits it."""
    typical_df = typical_values(
        count_values(df, survey.feature_names, weight="copies"), survey
    )
    defaults = dict(typical_df.select("feature", "default_value").collect())
    return {name: defaults.get(name) for name in survey.feature_names}


class Experiment:
    """Train on every subset of ``split`` except ``held_out``. Results are lazy and cached.

    ``fit_logistic`` can be overridden so that several experiments share the same training passes.
    """

    def __init__(
        self, split: Split, trees: TreeSettings = TreeSettings(), held_out: str = TEST
    ):
        self.split = split
        self.trees = trees
        self.held_out = held_out
        self.spark = split.vectors.sparkSession
        self.features = split.survey.feature_names
        self.training_sides = [subset for subset in split.shares if subset != held_out]
        self.fit_logistic = lambda: train_logistic(self.training_rows, self.features)

    @classmethod
    def from_record(
        cls,
        unique_vectors_df: DataFrame,
        survey: Questionnaire,
        metadata: Mapping[str, Any],
    ) -> Experiment:
        """Recreate an experiment from its `record` metadata. The input data must be unchanged."""
        fractions = holdout_fractions(metadata["test_share"])
        split = grouped_split(unique_vectors_df, survey, fractions, metadata["seed"])
        experiment = cls(split, TreeSettings(**metadata["tree_settings"]))
        if experiment.profile_version != metadata["profile_version"]:
            raise DataValidationError(
                "The profiles are not those that the models were built on."
            )
        return experiment

    @locked_cached_property
    def training_rows(self) -> DataFrame:
        return self.split.profiles(*self.training_sides)

    @locked_cached_property
    def test_rows(self) -> DataFrame:
        return self.split.profiles(self.held_out)

    @locked_cached_property
    def tree_trainer(self) -> TreeTrainer:
        return TreeTrainer(self.training_rows, self.features, self.split.seed)

    @locked_cached_property
    def models(self) -> dict[str, Classifier]:
        """The three baseline classifiers."""
        training_tasks = {
            LOGISTIC_REGRESSION: self.fit_logistic,
            RANDOM_FOREST: lambda: self.tree_trainer.random_forest(self.trees),
            GRADIENT_BOOSTING: lambda: self.tree_trainer.gradient_boosting(self.trees),
        }
        return concurrently(self.spark, training_tasks)

    @locked_cached_property
    def profile_version(self) -> str:
        """A content hash of the split's input rows."""
        cols = ", ".join(
            [*BitPacker(self.split.survey.features).key, "negatives", "positives"]
        )
        digest_df = aggregate(
            self.split.vectors, version=f"sha2({set_digest(cols)}, 256)"
        )
        return digest_df.first().version

    @locked_cached_property
    def record(self) -> dict[str, Any]:
        """The metadata needed to serve and retrain models built on the unique variant."""
        return {
            **self.split.record(),
            "test_share": self.split.shares[self.held_out],
            "dataset_variant": UNIQUE,
            "profile_version": self.profile_version,
            "target": self.split.survey.target,
            "features": self.features,
            "default_profile": compute_default_answers(
                self.training_rows, self.split.survey
            ),
            "threshold": DEFAULT_THRESHOLD,
            "tree_settings": asdict(self.trees),
            "models": {
                name: {"experiment_name": f"{name}_{UNIQUE}_{self.split.seed}"}
                for name in MODEL_NAMES
            },
        }

    def test_scores(
        self, *cols: str, models: Mapping[str, Classifier] | None = None
    ) -> DataFrame:
        """Return ``model_name``, ``y_true``, ``probability``, ``cols`` per test row and model."""
        return score_with_models(
            self.test_rows, models or self.models, "target AS y_true", *cols
        )

    def stored_scores(
        self, *cols: str, models: Mapping[str, Classifier] | None = None
    ) -> DataFrame:
        """Checkpoint `test_scores` to keep the models out of downstream query plans."""
        return checkpoint(self.test_scores(*cols, models=models))

    def imbalance_comparison(self) -> DataFrame:
        """Return the logistic classifier's test metrics for each class imbalance strategy."""
        class_sizes = [self.split.class_sizes[subset] for subset in self.training_sides]
        before = tuple(map(sum, zip(*class_sizes)))
        balanced = balance_classes(
            self.training_rows, UNDERSAMPLE, self.split.seed, before
        )
        # Sample 0 contains every row; sample 1 contains only the rows retained by undersampling.
        train_df = derive(
            derive(balanced.rows, sample="explode(sequence(0, copies))"), copies="1"
        )
        specs = {
            "original": logistic_spec(),
            "class_weighted": logistic_spec(balanced=True),
            "undersampling": logistic_spec(samples=[1]),
        }
        models = train_logistic_classifiers(train_df, self.features, specs, "sample")
        is_undersampled = "model_name = 'undersampling'"
        return project(
            Ranking(self.test_scores(models=models), ["model_name"]).metrics(),
            "model_name AS strategy",
            f"{self.split.size()}L AS source_rows",
            f"{before[0]}L AS negatives_before",
            f"{before[1]}L AS positives_before",
            f"if({is_undersampled}, {balanced.after[0]}L, {before[0]}L) AS negatives_after",
            f"if({is_undersampled}, {balanced.after[1]}L, {before[1]}L) AS positives_after",
            *METRICS,
            model=literal(LOGISTIC_REGRESSION),
            seed=literal(self.split.seed),
            threshold=literal(DEFAULT_THRESHOLD),
        )
