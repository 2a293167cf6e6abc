"""Response-level analyses of holdout scores: recalibration and paired model comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.estimates import DEFAULT_LEVEL
from cohortwise.functions.sql import project
from cohortwise.operators import evaluation
from cohortwise.operators.hypothesis import adjust_p_values
from cohortwise.operators.isotonic import cross_calibrate
from cohortwise.operators.joins import lookup_join_materialized
from cohortwise.operators.paired_areas import compare_areas
from cohortwise.sources.releases import Draft
from cohortwise.sources.tables import read_table
from cohortwise.workspace import checkpoint, resolve_output_dir

CALIBRATION_FOLDS = 5

_EXPERIMENT_KEY = ["experiment_id"]


def _read_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.get_latest_scores(
        read_table(spark, data_dir, "holdout_scores"), _EXPERIMENT_KEY
    )


def recalibrate_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = CALIBRATION_FOLDS,
) -> DataFrame:
    """Recalibrate each experiment's probabilities with out-of-fold isotonic regression.

    Returns one row per experiment and response, using the latest valid score. A response's fold is
    its id modulo ``folds``, and its calibrator is fitted on the other folds only. Calibration tables
    and summaries are published for each ``stage``: before and after recalibration.
    """
    scores = project(
        _read_latest_scores(spark, data_dir),
        *_EXPERIMENT_KEY,
        "response_id",
        f"int(pmod(response_id, {folds})) AS fold",
        "y_true",
        "probability",
    )
    draft = Draft(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/recalibration",
        "recalibrate_scores",
    )
    saved_scores = draft.write(
        "scores", cross_calibrate(checkpoint(scores), _EXPERIMENT_KEY, folds)
    )
    stack_expr = "stack(2, 'before', probability, 'after', calibrated_probability)"
    stage_scores = saved_scores.selectExpr(
        *_EXPERIMENT_KEY, "y_true", f"{stack_expr} AS (stage, probability)"
    ).dropna()
    keys = [*_EXPERIMENT_KEY, "stage"]
    bins = checkpoint(evaluation.compute_calibration_bins(stage_scores, keys))
    tables = {
        "calibration": bins.select(*keys, *evaluation.CALIBRATION_COLUMNS),
        "calibration_summary": evaluation.calibration_summary(bins, keys),
    }
    draft.write_all(tables, "csv")
    draft.publish(folds=folds)
    return saved_scores


def paired_auc_tests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    level: float = DEFAULT_LEVEL,
) -> DataFrame:
    """Run DeLong's test for a difference in ROC AUC on each pair of experiments that share a split.

    Each pair is compared on the responses that both experiments scored with the same label. The
    published table also includes p-values adjusted for the false discovery rate.
    """
    splits = (
        read_table(spark, data_dir, "experiments")
        .select(*_EXPERIMENT_KEY, "split_name")
        .dropna()
    )
    latest_scores = _read_latest_scores(spark, data_dir)
    scores = checkpoint(
        lookup_join_materialized(latest_scores, splits, _EXPERIMENT_KEY, "inner")
    )
    join_keys = ["split_name", "response_id", "y_true"]
    scores_a, scores_b = (
        project(
            scores,
            *join_keys,
            f"experiment_id experiment_{suffix}",
            f"probability probability_{suffix}",
        )
        for suffix in "ab"
    )
    paired_scores = (
        scores_a.join(scores_b, join_keys)
        .filter("experiment_a < experiment_b")
        .drop("response_id")
    )
    tests = compare_areas(
        paired_scores, ["experiment_a", "experiment_b", "split_name"], level
    )
    draft = Draft(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/paired_areas",
        "paired_auc_tests",
    )
    adjusted_tests = adjust_p_values(tests).select(*tests.columns, "p_adjusted")
    saved_tests = draft.write("tests", adjusted_tests)
    draft.publish(confidence_level=level)
    return saved_tests.drop("p_adjusted")
