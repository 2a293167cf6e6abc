"""Unit tests for core operators, using small inputs with hand-computed expected results."""

from __future__ import annotations

import math
import random
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from cohortwise import workspace
from cohortwise.errors import (
    DataValidationError,
    InvalidParameterError,
    MissingColumnError,
)
from cohortwise.functions.packing import BitPacker
from cohortwise.functions.sql import derive, literal, project, create_small_df
from cohortwise.operators import evaluation, explore
from cohortwise.operators.cells import count_values
from cohortwise.operators.numeric import Distribution
from cohortwise.plans import quality
from cohortwise.questionnaire import Questionnaire, Variable, binary, count, ordinal
from cohortwise.sources.releases import Release
from tests.helpers import collect_pandas

CHURN_QUESTIONNAIRE = Questionnaire(
    (binary("member"), ordinal("tier", 3), Variable("spend")), target="churned"
)


@pytest.fixture(scope="module")
def customers(spark):
    rows = [(0, 1, 1.0, 0), (0, 1, 2.0, 0), (0, None, 3.0, 1), (1, 2, 4.0, 1)]
    rows += [(1, 2, None, 1), (1, 2, math.nan, 1)]
    return create_small_df(
        spark, rows, "member int, tier int, spend double, churned int"
    )


def test_bit_packing_round_trips_when_fields_exceed_one_word(spark):
    variables = [Variable("signed", allowed=(-3, 0, 4)), Variable("weight")]
    variables += [count(f"count_{i}", 1000) for i in range(8)]
    rng = random.Random(0)
    rows = [
        (rng.choice([-3, 0, 4]), rng.random(), *rng.choices([0, 1, 512, 1000], k=8))
        for _ in range(50)
    ]
    columns = [variable.name for variable in variables]
    df = create_small_df(spark, rows, ", ".join(f"{name} double" for name in columns))
    packer = BitPacker(variables[::-1])
    assert "signed" in packer.fields and len(packer.loose) == 4
    unpacked_df = derive(project(df, **packer.pack()), **packer.unpack()).select(
        *columns
    )
    assert sorted(map(tuple, unpacked_df.collect())) == sorted(rows)


@pytest.mark.parametrize(
    "value", ["it's \\ a 'test'", 0.1, -1e-320, math.inf, -7, None, True]
)
def test_sql_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_describe_numeric_feature(customers):
    tables = explore.describe_feature(customers, CHURN_QUESTIONNAIRE, "spend")
    summary = tables["summary"].first()
    assert (summary.n, summary.missing_count, summary["median"], summary.iqr) == (
        4,
        2,
        2.5,
        1.5,
    )
    assert summary.variance == pytest.approx(5 / 3)
    assert collect_pandas(tables["by_target"], "target")["mean"].tolist() == [1.5, 3.5]


def test_describe_categorical_feature_includes_empty_and_missing_categories(customers):
    tables = explore.describe_feature(customers, CHURN_QUESTIONNAIRE, "tier")
    counts = collect_pandas(tables["summary"], "category").n
    assert counts.to_dict() == {"1": 2, "2": 3, "3": 0, "Missing": 1}
    percentages = collect_pandas(tables["prevalence"], "category").target_percentage
    assert percentages.fillna(-1).tolist() == [0, 100, -1, 100]


def test_statistical_method_depends_on_feature_type(customers):
    categorical = explore.feature_association(
        customers, CHURN_QUESTIONNAIRE, "member"
    ).first()
    assert (categorical.test, categorical.corrected, categorical.small_cells) == (
        "chi_square",
        True,
        4,
    )
    assert (categorical.chi_square, categorical.odds_ratio) == pytest.approx(
        (3, 3.5 * 2.5 / (0.5 * 1.5))
    )
    numeric = explore.feature_association(
        customers, CHURN_QUESTIONNAIRE, "spend", level=0.9
    ).first()
    assert (numeric.test, numeric.dof) == ("welch", 2)
    assert numeric.ci_upper == pytest.approx(2 + 2.91998558 * math.sqrt(0.5))
    intervals = collect_pandas(
        explore.feature_intervals(customers, CHURN_QUESTIONNAIRE, "tier"), "category"
    )
    assert intervals.n.to_dict() == {"1": 2, "2": 3, "all": 6}
    assert (intervals.ci_lower["1"], intervals.ci_upper["2"]) == (0, 1)
    assert (
        explore.feature_intervals(customers, CHURN_QUESTIONNAIRE, "spend").count() == 3
    )


def test_describe_feature_rejects_invalid_input(customers):
    for invalid_exprs in (
        dict(churned="nullif(churned, 0)"),
        dict(spend="double('inf')"),
    ):
        with pytest.raises(DataValidationError):
            explore.describe_feature(
                derive(customers, **invalid_exprs), CHURN_QUESTIONNAIRE, "spend"
            )
    with pytest.raises(MissingColumnError):
        explore.describe_feature(customers, CHURN_QUESTIONNAIRE, "height")


def test_profiles_are_deduplicated_before_columns_are_dropped(customers):
    deduped_df = explore.build_analysis_table(
        customers, CHURN_QUESTIONNAIRE, ["member"], "unique_profile_v1"
    )
    assert (deduped_df.columns, deduped_df.count()) == (
        ["member", "churned", "dataset_variant"],
        5,
    )
    assert (
        explore.build_analysis_table(
            customers, CHURN_QUESTIONNAIRE, ["spend"], drop_missing=True
        ).count()
        == 4
    )
    with pytest.raises(InvalidParameterError):
        explore.build_analysis_table(
            customers, CHURN_QUESTIONNAIRE, ["spend"], "balanced_train_v1"
        )


def test_extract_row_counts_reconcile_with_source(spark, awkward_dir, tmp_path):
    output_count = quality.complete_case_extract(
        spark, awkward_dir, tmp_path, ["income"]
    ).count()
    release = Release.find(spark, f"{tmp_path}/extract")
    dropped_counts = [
        release.manifest[f"{reason}_rows"]
        for reason in ("dropped_missing", "dropped_duplicate")
    ]
    assert (
        output_count + sum(dropped_counts) + release.table("quarantine").count()
        == release.manifest["source_rows"]
    )
    for features in ([], ["age", "age"], ["age", "diabetes_binary"]):
        with pytest.raises(InvalidParameterError):
            quality.complete_case_extract(spark, awkward_dir, features=features)


def test_histogram_range_is_widened_for_constant_column(spark):
    counts_df = count_values(spark.range(3).selectExpr("22.1D AS x"), ["x"])
    bins = collect_pandas(Distribution(counts_df, ["variable"]).histogram(4), "bin")
    assert bins.n.tolist() == [0, 0, 3, 0]
    assert (bins.bin_lower[0], bins.bin_upper[3]) == pytest.approx((21.6, 22.6))


@pytest.fixture(scope="module")
def scores(spark):
    rows = zip([0, 0, 0, 0, 1, 1, 1, 1], [0.05, 0.2, 0.4, 0.6, 0.35, 0.5, 0.8, 1.0])
    return create_small_df(spark, rows, "y_true int, probability double")


def test_metrics_match_hand_computed_values(scores):
    metrics = evaluation.Ranking(scores).metrics().first()
    assert (metrics.accuracy, metrics.precision, metrics.recall, metrics.f1) == (
        0.75,
    ) * 4
    assert (metrics.roc_auc, metrics.pr_auc) == pytest.approx(
        (13 / 16, (1 + 1 + 3 / 4 + 4 / 6) / 4)
    )
    bins_df = evaluation.compute_calibration_bins(scores, bins=2)
    assert collect_pandas(bins_df, "bin").observed_frequency.tolist() == [0.25, 0.75]
    summary = evaluation.calibration_summary(bins_df).first()
    assert summary.expected_calibration_error == pytest.approx(0.0125)


def test_threshold_table_matches_hand_computed_values(scores):
    thresholds_df = evaluation.threshold_table(scores, thresholds=[1, 0.5, 0])
    assert collect_pandas(thresholds_df, "threshold").true_positives.to_dict() == {
        0: 4,
        0.5: 3,
        1: 1,
    }
    assert (
        evaluation.filter_by_threshold(thresholds_df, 0.5 + 1e-12).first().specificity
        == 0.75
    )
    with pytest.raises(InvalidParameterError):
        evaluation.filter_by_threshold(thresholds_df, 0.45)
    for invalid_thresholds in ([], [1.1], [-0.1], [math.nan], ["0.5"]):
        with pytest.raises(InvalidParameterError):
            evaluation.threshold_table(scores, thresholds=invalid_thresholds)
    with pytest.raises(InvalidParameterError):
        evaluation.compute_calibration_bins(scores, bins=0)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.resolve_output_dir(spark, None).startswith(configured_dir)
    assert configured_dir in spark.sparkContext.getCheckpointDir()


def test_checkpoint_dir_follows_config_changes(spark, tmp_path):
    configured_dir = spark.conf.get("spark.checkpoint.dir")
    other_session = SimpleNamespace(
        sparkContext=spark.sparkContext,
        conf={"spark.checkpoint.dir": tmp_path.as_uri()},
    )
    workspace.get_checkpoint_dir(other_session)
    active_dir = spark.sparkContext.getCheckpointDir()
    workspace.get_checkpoint_dir(other_session)
    assert (
        str(tmp_path) in active_dir
        and spark.sparkContext.getCheckpointDir() == active_dir
    )
    workspace.get_checkpoint_dir(spark)
    assert configured_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_configured_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidParameterError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_locked_cached_property_computes_once_under_concurrent_access():
    class SlowComputation:
        @workspace.locked_cached_property
        def result(self):
            time.sleep(0.05)
            return object()

    computation = SlowComputation()
    with ThreadPoolExecutor(4) as pool:
        assert len(set(pool.map(lambda _: computation.result, range(4)))) == 1


def test_concurrent_jobs_have_isolated_local_properties(spark):
    sc = spark.sparkContext
    write_barrier = threading.Barrier(2)

    def write_then_read(name: str) -> str:
        sc.setLocalProperty("owner", name)
        write_barrier.wait()
        return sc.getLocalProperty("owner")

    jobs = {name: partial(write_then_read, name) for name in "ab"}
    assert workspace.concurrently(spark, jobs) == {"a": "a", "b": "b"}


def test_job_failure_cancels_concurrent_jobs(spark):
    long_job = (
        spark.range(10**11, numPartitions=1).selectExpr("bit_xor(xxhash64(id))").collect
    )
    nested_job = partial(workspace.concurrently, spark, {"long": long_job})
    start_time = time.monotonic()
    with pytest.raises(ZeroDivisionError):
        workspace.concurrently(spark, {"nested": nested_job, "failing": lambda: 1 / 0})
    assert time.monotonic() - start_time < 30
