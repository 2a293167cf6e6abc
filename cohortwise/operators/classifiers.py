"""Three baseline classifiers with a common interface: train, then `score` any DataFrame.

Training data contains the feature columns, ``target`` and ``copies`` (the row's frequency).
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

import pandas as pd
from pyspark import RDD, Broadcast, SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from cohortwise.errors import InvalidParameterError, ModelTrainingError
from cohortwise.functions.estimates import logistic_probability
from cohortwise.functions.packing import pack_sort_keys, infer_bit_widths
from cohortwise.functions.sql import derive, literal, project, create_small_df
from cohortwise.functions.trees import Ensemble
from cohortwise.operators.ensembles import (
    binned_blocks,
    boost,
    repartition_blocks,
    find_split_thresholds,
    grow_forest,
)
from cohortwise.operators.joins import lookup_join_materialized
from cohortwise.operators.logit import LogitSpec, fit_logits
from cohortwise.operators.sampling import DEFAULT_SEED, explode_numbered_copies
from cohortwise.operators.validation import require_both_classes, require_training_rows
from cohortwise.workspace import checkpoint, locked_cached_property

LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"
GRADIENT_BOOSTING = "gradient_boosting"
MODEL_NAMES = (LOGISTIC_REGRESSION, RANDOM_FOREST, GRADIENT_BOOSTING)

L2_PENALTY = 1.0
# Tree training scans the data hundreds of times, so even small tables benefit from several tasks.
# Below this row count, a boosting task's overhead exceeds its processing time.
SMALL_PARTITION_ROWS = 75_000
SMALL_DATA_PARTITIONS = 16
LARGE_PARTITION_ROWS = 500_000
# One forest nearly saturates the cores. Higher concurrency would only increase memory usage.
MAX_CONCURRENT_FORESTS = 2
MAX_TREE_DEPTH = 30
EQUAL_WEIGHTS = (1.0, 1.0)

_forest_semaphore = threading.Semaphore(MAX_CONCURRENT_FORESTS)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the random forest and gradient boosting models.

    Trees are depth-limited and discretise numeric features into at most ``max_bins`` bins. Each
    forest split considers ``forest_split_features`` features, which defaults to the square root
    of the feature count.
    """

    forest_trees: int = 100
    forest_depth: int = 14
    forest_leaf_rows: int = 1
    forest_split_features: int | None = None
    boosting_trees: int = 100
    boosting_depth: int = 3
    boosting_leaf_rows: int = 1
    learning_rate: float = 0.1
    max_bins: int = 128

    def __post_init__(self) -> None:
        params = {
            name: value for name, value in vars(self).items() if value is not None
        }
        if not 0 < params.pop("learning_rate", 0) <= 1:
            raise InvalidParameterError(
                "The learning rate lies above 0 and at most at 1."
            )
        for name, value in params.items():
            if not isinstance(value, int) or value < 1 + (name == "max_bins"):
                raise InvalidParameterError(
                    f"{value!r} is too small or not whole for {name}."
                )
        if max(self.forest_depth, self.boosting_depth) > MAX_TREE_DEPTH:
            raise InvalidParameterError(
                f"Trees are at most {MAX_TREE_DEPTH} levels deep."
            )


@dataclass(frozen=True)
class LogisticClassifier:
    """A fitted logistic regression on standardised features, with its scaling parameters."""

    features: Sequence[str]
    means: Sequence[float]
    scales: Sequence[float]
    intercept: float
    coefficients: Sequence[float]
    parameters: Mapping[str, Any]

    @property
    def weights(self) -> list[float]:
        """The intercept followed by the coefficients, on the original feature scale."""
        slopes = [
            coefficient / scale
            for coefficient, scale in zip(self.coefficients, self.scales)
        ]
        offset = math.fsum(slope * mean for slope, mean in zip(slopes, self.means))
        return [self.intercept - offset, *slopes]

    def score(self, rows: DataFrame, column: str = "probability") -> DataFrame:
        probability_expr = logistic_probability(
            self.features, map(literal, self.weights)
        )
        return derive(rows, **{column: probability_expr})


def score_by_group(
    rows: DataFrame,
    features: Sequence[str],
    group_col: str,
    models: Mapping[int, LogisticClassifier],
) -> DataFrame:
    """Add ``probability`` using each group's model, dropping rows whose group has no model."""
    weights_df = create_small_df(
        rows.sparkSession,
        [(key, model.weights) for key, model in models.items()],
        f"{group_col} {dict(rows.dtypes)[group_col]}, weights array<double>",
    )
    weight_exprs = (f"get(weights, {index})" for index in range(len(features) + 1))
    probability_expr = logistic_probability(features, weight_exprs)
    joined_df = lookup_join_materialized(rows, weights_df, [group_col], "inner")
    return derive(joined_df, probability=probability_expr).drop("weights")


@dataclass(frozen=True)
class TreeClassifier:
    """A fitted tree ensemble and its ordered input features."""

    features: Sequence[str]
    model: Ensemble
    _sent: dict[SparkContext, Broadcast] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @property
    def parameters(self) -> Mapping[str, Any]:
        return self.model.parameters

    def score(self, rows: DataFrame, column: str = "probability") -> DataFrame:
        """Add predicted probabilities. The trees are broadcast once per SparkContext and reused."""
        sc = rows.sparkSession.sparkContext
        if sc not in self._sent:
            self._sent[sc] = sc.broadcast(list(self.model.trees))
        broadcast_trees = self._sent[sc]
        model = replace(self.model, trees=[])

        @pandas_udf("double")
        def predict_proba(*feature_series: pd.Series) -> pd.Series:
            model.trees[:] = broadcast_trees.value
            return pd.Series(
                model.probabilities(series.to_numpy() for series in feature_series)
            )

        feature_cols = (expr(f"double({name})") for name in self.features)
        return rows.withColumn(column, predict_proba(*feature_cols))


Classifier = LogisticClassifier | TreeClassifier


def logistic_spec(
    samples: Iterable[int] = (0,),
    balanced: bool = False,
    class_weights: Sequence[float] = EQUAL_WEIGHTS,
) -> LogitSpec:
    return LogitSpec(tuple(samples), None, L2_PENALTY, balanced, tuple(class_weights))


def train_logistic_classifiers(
    rows: DataFrame,
    features: Sequence[str],
    specs: Mapping[Hashable, LogitSpec],
    sample: str = "0",
) -> dict[Hashable, LogisticClassifier]:
    """Train several logistic classifiers in shared passes over the data; see `logistic_spec`."""
    outcome = "if(target IN (0, 1), target, NULL)"
    counts_df = derive(
        rows, negatives=f"copies * (1 - {outcome})", positives=f"copies * {outcome}"
    )
    classifiers = {}
    for name, fit in fit_logits(counts_df, features, specs, sample).items():
        require_both_classes(fit.negatives, fit.positives)
        if not fit.converged:
            raise ModelTrainingError(
                f"The logistic classifier {name!r} did not converge."
            )
        intercept, *coefficients = fit.coefficients.tolist()
        classifiers[name] = LogisticClassifier(
            list(features),
            fit.means.tolist(),
            fit.scales.tolist(),
            intercept,
            coefficients,
            {
                "l2_penalty": specs[name].penalty,
                "balanced": specs[name].balanced,
                "class_weights": list(specs[name].class_weights),
            },
        )
    return classifiers


def train_logistic(
    rows: DataFrame,
    features: Sequence[str],
    balanced: bool = False,
    class_weights: Sequence[float] = EQUAL_WEIGHTS,
) -> LogisticClassifier:
    """Train an L2-regularised logistic regression on standardised features.

    Minimises the total log-loss plus half the sum of squared coefficients.
    """
    spec = logistic_spec(balanced=balanced, class_weights=class_weights)
    return train_logistic_classifiers(rows, features, {LOGISTIC_REGRESSION: spec})[
        LOGISTIC_REGRESSION
    ]


class TreeTrainer:
    """Trains multiple tree ensembles on validated, deterministically partitioned data.

    Random numbers are generated per partition, so a seed only reproduces the same trees if
    partitioning and sort order depend solely on row content. ``class_weights`` is ordered
    (negative, positive); ``balanced`` first rescales both classes to the same total weight.
    """

    def __init__(
        self, rows: DataFrame, features: Sequence[str], seed: int = DEFAULT_SEED
    ):
        self.features, self.seed = list(features), seed
        self._size, *self._classes = require_training_rows(rows, features, "copies")
        cast_exprs = {name: f"double({name})" for name in [*features, "target"]}
        self._rows = project(rows, "copies", **cast_exprs)
        self._binnings: dict[tuple, tuple[list, RDD]] = {}
        self._binning_turn = threading.Lock()

    @locked_cached_property
    def weighted_rows(self) -> DataFrame:
        """The training rows with ``copies`` as a frequency weight."""
        return self._laid_out(self._rows, self._size)

    @locked_cached_property
    def single_rows(self) -> DataFrame:
        """The rows exploded by ``copies``, so bootstrapping samples each response independently."""
        if sum(self._classes) == self._size:
            return self.weighted_rows
        return self._laid_out(
            derive(explode_numbered_copies(self._rows), copies="1"), sum(self._classes)
        )

    def random_forest(
        self,
        settings: TreeSettings = TreeSettings(),
        balanced: bool = False,
        class_weights: Sequence[float] = EQUAL_WEIGHTS,
    ) -> TreeClassifier:
        """Train a random forest with bootstrapping, Gini impurity and per-split feature subsets."""
        parameters = {
            "numTrees": settings.forest_trees,
            "maxDepth": settings.forest_depth,
            "minInstancesPerNode": settings.forest_leaf_rows,
            "maxBins": settings.max_bins,
            "featureSubsetStrategy": str(settings.forest_split_features or "sqrt"),
            "impurity": "gini",
            "bootstrap": True,
        }
        default_split_features = math.ceil(math.sqrt(len(self.features)))
        fit_trees = partial(
            grow_forest,
            tree_count=settings.forest_trees,
            depth=settings.forest_depth,
            leaf_rows=settings.forest_leaf_rows,
            split_features=settings.forest_split_features or default_split_features,
            seed=self.seed,
        )
        with _forest_semaphore:
            return self._train(fit_trees, False, parameters, balanced, class_weights)

    def gradient_boosting(
        self,
        settings: TreeSettings = TreeSettings(),
        balanced: bool = False,
        class_weights: Sequence[float] = EQUAL_WEIGHTS,
    ) -> TreeClassifier:
        """Train gradient-boosted trees with log-loss and no row subsampling."""
        parameters = {
            "maxIter": settings.boosting_trees,
            "maxDepth": settings.boosting_depth,
            "minInstancesPerNode": settings.boosting_leaf_rows,
            "maxBins": settings.max_bins,
            "stepSize": settings.learning_rate,
            "lossType": "logistic",
            "subsamplingRate": 1.0,
        }
        fit_trees = partial(
            boost,
            tree_count=settings.boosting_trees,
            depth=settings.boosting_depth,
            leaf_rows=settings.boosting_leaf_rows,
            learning_rate=settings.learning_rate,
        )
        return self._train(fit_trees, True, parameters, balanced, class_weights)

    @locked_cached_property
    def _bits(self) -> dict[str, int]:
        return infer_bit_widths(self._rows)

    def _laid_out(self, rows: DataFrame, size: int) -> DataFrame:
        """Repartition and sort by all columns, bit-packing rows for the shuffle and checkpoint."""
        packed_df, unpack_exprs = pack_sort_keys(rows, self._bits)
        partitioned_df = packed_df.repartition(
            _num_partitions(size), *map(expr, unpack_exprs.values())
        )
        sorted_df = checkpoint(partitioned_df.sortWithinPartitions(*packed_df.columns))
        output_cols = [*self.features, "target", "copies"]
        return project(sorted_df, **{name: unpack_exprs[name] for name in output_cols})

    def _binned(
        self, explode_copies: bool, weights: tuple[float, float], bins: int
    ) -> tuple[list, RDD]:
        """Return split thresholds and binned rows, cached by row count, class weights and bins."""
        size = sum(self._classes) if explode_copies else self._size
        cache_key, (neg_weight, pos_weight) = (size, weights, bins), weights
        with self._binning_turn:
            if cache_key not in self._binnings:
                rows = self.single_rows if explode_copies else self.weighted_rows
                weight = f"copies * if(target = 1, {literal(pos_weight)}, {literal(neg_weight)})"
                total_weight = (
                    neg_weight * self._classes[0] + pos_weight * self._classes[1]
                )
                thresholds = find_split_thresholds(
                    rows, self.features, weight, size, total_weight, bins, self.seed
                )
                self._binnings[cache_key] = thresholds, binned_blocks(
                    rows, self.features, thresholds, size
                )
            return self._binnings[cache_key]

    def _train(
        self,
        fit_trees: Callable[..., Sequence],
        boosted: bool,
        parameters: dict[str, Any],
        balanced: bool,
        class_weights: Sequence[float],
    ) -> TreeClassifier:
        weights = tuple(
            weight * (sum(self._classes) / 2 / class_size if balanced else 1.0)
            for weight, class_size in zip(class_weights, self._classes)
        )
        thresholds, blocks = self._binned(not boosted, weights, parameters["maxBins"])
        size = self._size if boosted else sum(self._classes)
        trees = fit_trees(
            repartition_blocks(blocks, size, boosted), thresholds, weights
        )
        weight_params = {"balanced": balanced, "class_weights": list(class_weights)}
        model_params = {**parameters, "seed": self.seed, **weight_params}
        return TreeClassifier(
            self.features, Ensemble(trees, thresholds, boosted, model_params)
        )


def _num_partitions(rows: int) -> int:
    min_partitions = min(math.ceil(rows / SMALL_PARTITION_ROWS), SMALL_DATA_PARTITIONS)
    return max(min_partitions, math.ceil(rows / LARGE_PARTITION_ROWS))


def score_with_models(
    rows: DataFrame, models: Mapping[str, Classifier], *kept: str
) -> DataFrame:
    """Return the ``kept`` columns, ``model_name`` and ``probability`` per input row and model."""
    stack_args = []
    for index, (name, model) in enumerate(models.items()):
        rows = model.score(rows, f"probability_{index}")
        stack_args += [literal(name), f"probability_{index}"]
    stack_expr = (
        f"stack({len(models)}, {', '.join(stack_args)}) AS (model_name, probability)"
    )
    return rows.selectExpr(*kept, stack_expr)
