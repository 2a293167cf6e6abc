"""Saving and loading classifiers with their metadata and metrics."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from cohortwise.errors import DataLoadError
from cohortwise.functions.trees import NODE_DTYPE, Ensemble
from cohortwise.operators.classifiers import (
    Classifier,
    LogisticClassifier,
    TreeClassifier,
)
from cohortwise.sources.releases import Draft, Release
from cohortwise.storage import Storage
from cohortwise.workspace import concurrently

JOB_NAME = "export_modeling"
METADATA_FILE = "metadata.json"
METRICS_FILE = "metrics.json"

_TREE_FORMAT = "tree_arrays"
# Ensembles stored in these formats are treated as missing, so they are retrained.
_LEGACY_FORMATS = ("RandomForestClassificationModel", "GBTClassificationModel")

Models = Mapping[str, Classifier]


@dataclass(frozen=True)
class ModelStore:
    """Loaded models and metadata. ``retrained`` is true if loading required retraining."""

    models: dict[str, Classifier]
    metadata: dict[str, Any]
    retrained: bool


def _output_name(model_name: str) -> str:
    return f"models/{model_name}"


def _write_model(draft: Draft, name: str, model: Classifier) -> None:
    if isinstance(model, LogisticClassifier):
        draft.write_document(_output_name(name), asdict(model))
    else:
        path = draft.reserve(
            _output_name(name),
            _TREE_FORMAT,
            features=model.features,
            parameters=model.parameters,
            boosted=model.model.boosted,
            tree_count=len(model.model.trees),
            cuts=[feature_cuts.tolist() for feature_cuts in model.model.cuts],
        )
        serialized_trees = [
            (index, tree.tobytes()) for index, tree in enumerate(model.model.trees)
        ]
        trees_df = draft.spark.createDataFrame(
            serialized_trees, "tree_no int, nodes binary"
        )
        trees_df.write.parquet(f"{path}/data")


def _write_models(draft: Draft, models: Models) -> None:
    tasks = {
        name: partial(_write_model, draft, name, model)
        for name, model in models.items()
    }
    concurrently(draft.spark, tasks)


def _is_stored(release: Release, output_name: str) -> bool:
    if not release.has(output_name):
        return False
    path = release.paths(output_name)[0]
    output = release.outputs[output_name]
    if output["format"] == _TREE_FORMAT:
        return Storage(release.spark, path).has_files(f"{path}/data")
    return output["format"] not in _LEGACY_FORMATS


def _read_model(release: Release, name: str) -> Classifier:
    path = release.paths(_output_name(name))[0]
    output = release.outputs[_output_name(name)]
    if output["format"] != _TREE_FORMAT:
        return LogisticClassifier(**release.document(_output_name(name)))
    tree_table = release.spark.read.parquet(f"{path}/data").toArrow().sort_by("tree_no")
    if len(tree_table) != output["tree_count"]:
        job = release.manifest["job"]
        raise DataLoadError(
            f"Some trees of {name} are absent from {path}. Run {job} again."
        )
    trees = [
        np.frombuffer(nodes, NODE_DTYPE) for nodes in tree_table["nodes"].to_pylist()
    ]
    cuts = [np.array(feature_cuts) for feature_cuts in output["cuts"]]
    ensemble = Ensemble(trees, cuts, output["boosted"], output["parameters"])
    return TreeClassifier(output["features"], ensemble)


def save_models(
    spark: SparkSession,
    root: str,
    models: Models,
    metadata: Mapping[str, Any],
    metrics: Any = None,
    job: str = JOB_NAME,
) -> Release:
    """Publish a model release. The metadata's ``models`` entry defaults to the given models."""
    draft = Draft(spark, root, job)
    _write_models(draft, models)
    model_entries = {
        name: {"parameters": model.parameters} for name, model in models.items()
    }
    draft.write_document(METADATA_FILE, {"models": model_entries, **metadata})
    if metrics is not None:
        draft.write_document(METRICS_FILE, metrics)
    return draft.publish()


def is_release_complete(spark: SparkSession, root: str, release_number: int) -> bool:
    """Return whether the latest release is the given one (or restores it) and has all its files."""
    try:
        release = Release.find(spark, root)
    except DataLoadError:
        return False
    return bool(
        release
        and release.manifest.get("restores", release.manifest["release"])
        == release_number
        and all(_is_stored(release, output_name) for output_name in release.outputs)
    )


def open_models(
    spark: SparkSession,
    root: str,
    retrain: Callable[[dict[str, Any]], Models] | None = None,
) -> ModelStore:
    """Load every model listed in the metadata.

    If model files are missing, ``retrain`` rebuilds the models from the metadata and they are
    republished. Without ``retrain``, missing files raise ``DataLoadError``.
    """
    release = Release.open(spark, root, JOB_NAME)
    job = release.manifest["job"]
    try:
        metadata = release.document(METADATA_FILE)
        names = list(metadata["models"])
    except (ValueError, KeyError, TypeError, Py4JJavaError) as error:
        raise DataLoadError(
            f"The metadata in {root} is unreadable. Run {job} again."
        ) from error
    missing = [name for name in names if not _is_stored(release, _output_name(name))]
    if missing and not retrain:
        raise DataLoadError(
            f"The files of {missing} are absent from {root}. Run {job} again."
        )
    if missing:
        draft = Draft(spark, root, job, extends=release)
        _write_models(draft, retrain(metadata))
        original_number = release.manifest.get("restores", release.manifest["release"])
        release = draft.publish(retrained=True, restores=original_number)
    models = concurrently(
        spark, {name: partial(_read_model, release, name) for name in names}
    )
    return ModelStore(models, metadata, retrained=bool(missing))
