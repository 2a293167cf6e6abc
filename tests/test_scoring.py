"""Tests for the model store and for batch and streaming request scoring."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pytest

from cohortwise.errors import DataLoadError, DataValidationError
from cohortwise.operators import requests
from cohortwise.operators.classifiers import LogisticClassifier
from cohortwise.questionnaire import HEALTH_SURVEY
from cohortwise.sources.model_store import METADATA_FILE, open_models, save_models

NULL_SCORE_FIELDS = dict(defaulted_count=None, probability=None, classification=None)


def test_missing_or_corrupt_metadata_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(DataLoadError, match="Run export_modeling first"):
        open_models(spark, str(tmp_path))
    metadata_path = Path(
        save_models(spark, str(tmp_path), {}, {}).paths(METADATA_FILE)[0]
    )
    # Simulate corrupt metadata with truncated JSON.
    metadata_path.write_text('{"models": ')
    with pytest.raises(DataLoadError, match="unreadable.*Run export_modeling"):
        open_models(spark, str(tmp_path))


def test_rejects_model_with_mismatched_features(spark):
    model = LogisticClassifier(
        ["bmi", "shoe_size"], [0, 0], [1, 1], 0.0, [1.0, 1.0], {}
    )
    with pytest.raises(DataValidationError, match="shoe_size"):
        requests.score_requests(spark.range(1), HEALTH_SURVEY, model)
