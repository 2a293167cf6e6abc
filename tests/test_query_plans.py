"""Check scans and shuffles in query plans, since timings on small tables cannot reveal them."""

from __future__ import annotations

import re

import pytest

from cohortwise.operators import variants
from cohortwise.operators.evaluation import Ranking
from cohortwise.questionnaire import HEALTH_SURVEY
from cohortwise.sources.tables import read_responses

SCORE_COLUMNS = ["experiment_id", "y_true", "probability"]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_feature_vectors_are_preaggregated_and_packed_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(
        variants.feature_vectors(read_responses(spark, small_dir), HEALTH_SURVEY)
    )
    (shuffle_keys,) = re.findall(r"hashpartitioning\((.*)\)", plan)
    assert re.findall(r"(\w+)#", shuffle_keys) == ["packed_answers", "bmi"]
    assert "partial_sum" in plan and "LessThanOrEqual(age,13)" in plan
