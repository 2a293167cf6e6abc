"""Check design-based survey estimates against textbook formulas."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pytest

from cohortwise.errors import ModelTrainingError
from cohortwise.plans import population
from cohortwise.questionnaire import HEALTH_SURVEY
from cohortwise.sources.releases import Release
from tests import made_up
from tests.helpers import (
    TARGET,
    collect_pandas,
)

SAMPLING_UNIT_KEYS = ["stratum_id", "unit_id"]


def test_prevalence_join_excludes_numeric_features_and_shuffles_by_unit_once(
    spark, small_dir, monkeypatch
):
    dataframe_cls, plans = type(spark.range(0)), []

    def capture_plan(action):
        def wrapper(df):
            plans.append(
                (df.columns, df._jdf.queryExecution().executedPlan().toString())
            )
            return action(df)

        return wrapper

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(
            dataframe_cls, name, capture_plan(getattr(dataframe_cls, name))
        )
    population.weighted_prevalence(spark, small_dir)
    (joined_columns,) = (columns for columns, plan in plans if "Join" in plan)
    assert not set(joined_columns) & set(HEALTH_SURVEY.numeric)
    unit_shuffle_pattern = r"hashpartitioning\(stratum_id#\w+, unit_id#"
    assert sum(bool(re.search(unit_shuffle_pattern, plan)) for _, plan in plans) == 1


@pytest.mark.parametrize("bmi, used", [(24.0, 4), (None, 0)])
def test_manifest_counts_with_duplicate_ids_and_null_keys(spark, tmp_path, bmi, used):
    # Synthetic data: response 1 and design row 2 are duplicated, and response 3 is invalid.
    responses = [
        made_up.make_response(i, bmi=-1.0 if i == 3 else bmi)
        for i in (1, 1, 2, 3, 4, 5)
    ]
    responses[-1]["response_id"] = None
    design = [(1, 1.0, 1, 1), (2, 2.0, 1, 2), (2, 2.0, 1, 2), (3, 1.0, 2, 1)]
    design += [
        (4, 1.0, 1, None),
        (4, 1.0, None, 1),
        (4, math.nan, 4, 1),
        (None, 1.0, 3, 1),
    ]
    data_dir = made_up.write_tables(
        tmp_path, survey_responses=responses, response_design=design
    )
    result_df = population.weighted_prevalence(spark, data_dir, tmp_path)
    assert set(result_df.select("n", "weight_total", "dof").collect()) == (
        {(4, 6.0, 1)} if used else set()
    )
    manifest = Release.find(spark, f"{tmp_path}/weighted_prevalence").manifest
    assert (manifest["rows_used"], manifest["strata"], manifest["units"]) == (
        used,
        3,
        4,
    )
    excluded_counts = manifest["left_out_invalid"], manifest["left_out_without_design"]
    assert excluded_counts == ((1, 1) if used else (6, 0))


@pytest.mark.parametrize("second_stratum, dof", [(1, 1), (2, 0)])
def test_confidence_intervals_require_both_classes_and_a_stratum_with_two_units(
    spark, tmp_path, second_stratum, dof
):
    data_dir = made_up.write_tables(
        tmp_path,
        survey_responses=[
            made_up.make_response(1),
            made_up.make_response(2, sex=1, **{TARGET: 1}),
        ],
        response_design=[(1, 3.0, 1, 1), (2, 1.0, second_stratum, 2)],
    )
    prevalence = collect_pandas(
        population.weighted_prevalence(spark, data_dir), "feature", "category"
    )
    overall = prevalence.loc["all", "all"]
    men = prevalence.loc["sex", "1"]
    assert (overall.estimate, overall.dof, np.isnan(overall.ci_lower)) == (
        0.25,
        dof,
        dof == 0,
    )
    assert overall.std_error == pytest.approx(3 / 16 * (2 if dof else math.sqrt(2)))
    assert (men.estimate, men.std_error) == (1, 0) and np.isnan(men.ci_upper)


def test_prevalence_is_empty_and_regression_raises_without_valid_responses(
    spark, barren_dir, tmp_path
):
    assert population.weighted_prevalence(spark, barren_dir).collect() == []
    with pytest.raises(ModelTrainingError):
        population.survey_design_regression(spark, barren_dir, tmp_path)
    assert not any(tmp_path.iterdir())
