"""Tests for classifiers, using exact values for unique fits and holdout accuracy otherwise."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from cohortwise.errors import DataValidationError
from cohortwise.functions.sql import create_small_df
from cohortwise.operators.classifiers import (
    TreeTrainer,
    train_logistic,
)
from tests.helpers import (
    collect_pandas,
)


def test_logistic_gives_constant_feature_unit_scale_and_converges_on_separable_classes(
    spark,
):
    rows = [(22.1, x, int(x > 4), 1) for x in range(9)]
    df = create_small_df(spark, rows, "constant double, x int, target int, copies int")
    model = train_logistic(df, ["constant", "x"])
    assert (model.scales[0], model.coefficients[0]) == (1, 0) and model.coefficients[
        1
    ] > 1


@pytest.mark.parametrize("train", [train_logistic, TreeTrainer])
@pytest.mark.parametrize(
    "last_row",
    [(None, 1), (math.nan, 1), (math.inf, 1), (3.0, 0), (3.0, 2), (3.0, None)],
)
def test_training_rejects_invalid_values_and_single_class_data(spark, train, last_row):
    df = create_small_df(spark, [(1.0, 0), (2.0, 0), last_row], "x double, target int")
    with pytest.raises(DataValidationError):
        train(df.selectExpr("*", "1 AS copies"), ["x"])


def test_weighted_rows_are_exploded_for_bootstrapping_without_partition_skew(spark):
    weighted_rows = [(1, 0, 1), (2, 1, 250), (3, 0, 399_749)]
    trainer = TreeTrainer(
        create_small_df(spark, weighted_rows, "x int, target int, copies bigint"), ["x"]
    )
    exploded = collect_pandas(
        trainer.single_rows.selectExpr("target", "copies", "spark_partition_id() task")
    )
    assert (len(exploded), exploded.target.sum(), set(exploded.copies)) == (
        400_000,
        250,
        {1},
    )
    assert exploded.task.value_counts(normalize=True).max() < 0.2
    assert sorted(row.copies for row in trainer.weighted_rows.collect()) == [
        1,
        250,
        399_749,
    ]
