"""Model evaluation queries over the holdout scores logged by previous experiments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortwise.errors import UnsupportedAnalysisError
from cohortwise.functions.estimates import CONFUSION_COUNTS
from cohortwise.functions.rules import nullify_invalid_answers
from cohortwise.functions.sql import aggregate, derive, literal, is_in, project
from cohortwise.operators import evaluation
from cohortwise.operators.bootstrap import RESAMPLES, bootstrap_intervals
from cohortwise.operators.evaluation import (
    HAS_BOTH_CLASSES,
    METRICS,
    THRESHOLD_GRID,
    Ranking,
)
from cohortwise.operators.joins import lookup_join, lookup_join_materialized
from cohortwise.operators.leakage import (
    SCENARIO_VARIANTS,
    TEST_SUBSETS,
    training_matches,
)
from cohortwise.operators.sketches import sketch_ranking_metrics
from cohortwise.operators.splitting import TEST, TRAIN
from cohortwise.plans.inputs import read_scores
from cohortwise.questionnaire import HEALTH_SURVEY
from cohortwise.sources.releases import Draft, Release
from cohortwise.sources.tables import read_responses, read_table
from cohortwise.workspace import resolve_output_dir

EXPERIMENT_KEY = ["experiment_id"]
SUBGROUP_FEATURES = ("sex", "age", "income")


def _load_ranking(spark: SparkSession, data_dir: str) -> Ranking:
    return Ranking(read_scores(spark, data_dir), EXPERIMENT_KEY)


def validate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each experiment's logged labels and probabilities before evaluation.

    Returns one row per experiment that is registered or has scores. An experiment is valid if it
    has no invalid rows and contains both classes. The other evaluations skip invalid rows.
    """
    counts = evaluation.check_scores(
        read_table(spark, data_dir, "holdout_scores"), EXPERIMENT_KEY
    )
    registered = project(
        read_table(spark, data_dir, "experiments"), *EXPERIMENT_KEY, registered="true"
    )
    return derive(
        registered.join(counts, EXPERIMENT_KEY, "full").fillna(0).fillna(False),
        has_both_classes=HAS_BOTH_CLASSES,
        is_valid="has_both_classes AND bad_outcomes + bad_probabilities = 0",
    )


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all classification metrics for each experiment, without ranking the experiments.

    Single-class experiments are excluded. Confusion counts use a fixed threshold of 0.5 so that
    they are comparable, and the areas under the ROC and precision-recall curves are exact.
    """
    metrics = _load_ranking(spark, data_dir).metrics().filter(HAS_BOTH_CLASSES)
    with_metadata = metrics.join(
        read_table(spark, data_dir, "experiments"), EXPERIMENT_KEY, "left"
    )
    return with_metadata.selectExpr(*EXPERIMENT_KEY, "model_name", "n", *METRICS)


def threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = THRESHOLD_GRID
) -> DataFrame:
    """Compute each experiment's precision, recall, specificity and F1 at every threshold.

    A probability at or above the threshold is a positive prediction. No threshold is selected,
    because the best one depends on misclassification costs.
    """
    threshold_metrics = evaluation.threshold_table(
        read_scores(spark, data_dir), EXPERIMENT_KEY, thresholds
    )
    return threshold_metrics.selectExpr(
        *EXPERIMENT_KEY,
        "int(round(100 * threshold)) AS threshold_percent",
        "threshold",
        *CONFUSION_COUNTS,
        "precision",
        "recall",
        "specificity",
        "f1",
    )


def decision_curve(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = THRESHOLD_GRID
) -> DataFrame:
    """Compare each experiment's net benefit with treat-all and treat-none at every threshold."""
    threshold_metrics = evaluation.threshold_table(
        read_scores(spark, data_dir), EXPERIMENT_KEY, thresholds
    )
    return evaluation.net_benefit(threshold_metrics, EXPERIMENT_KEY)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with observed frequency in ten equal-width bins.

    Returns one row per experiment and non-empty bin. ``well_filled`` flags bins with enough scores
    to plot.
    """
    bins = evaluation.compute_calibration_bins(
        read_scores(spark, data_dir), EXPERIMENT_KEY
    )
    return bins.selectExpr(*EXPERIMENT_KEY, *evaluation.CALIBRATION_COLUMNS)


def calibration_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's Brier score and expected calibration error (ECE).

    ECE is the gap between predicted probability and observed frequency, averaged over the bins of
    `calibration_table` and weighted by bin size.
    """
    bins = evaluation.compute_calibration_bins(
        read_scores(spark, data_dir), EXPERIMENT_KEY
    )
    return evaluation.calibration_summary(bins, EXPERIMENT_KEY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's exact ROC curve with redundant points removed.

    Points are numbered from the origin by descending threshold, and trapezoidal integration over
    them gives the exact ROC AUC. Single-class experiments are excluded.
    """
    return _load_ranking(spark, data_dir).roc_curve()


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's exact precision-recall curve with redundant points removed.

    Points are numbered by ascending threshold, and precision is not interpolated. Single-class
    experiments are excluded.
    """
    return _load_ranking(spark, data_dir).precision_recall_curve()


def seen_unseen_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each experiment separately on feature vectors seen and unseen in training.

    Better performance on seen rows indicates train/test leakage. A score with an unknown response
    or split counts as unseen. Single-class subsets are excluded.
    """
    experiments = read_table(spark, data_dir, "experiments")
    splits = experiments.select(*EXPERIMENT_KEY, "split_name")
    scores = lookup_join_materialized(
        read_scores(spark, data_dir), splits, EXPERIMENT_KEY, "inner"
    )
    member_keys = ["split_name", "response_id"]
    train_members = read_table(spark, data_dir, "split_members").filter(
        f"side = '{TRAIN}'"
    )
    test_members = project(
        scores.dropna(subset=member_keys), *member_keys, side=literal(TEST)
    )
    responses = read_responses(spark, data_dir)
    matches = training_matches(
        train_members.unionByName(test_members), responses, HEALTH_SURVEY
    )
    seen_members = matches.filter("seen_in_training").select(
        *member_keys, "seen_in_training"
    )
    subsets = derive(
        lookup_join(scores, seen_members, member_keys),
        test_subset=f"explode({TEST_SUBSETS})",
    )
    metrics = (
        Ranking(subsets, [*EXPERIMENT_KEY, "test_subset"])
        .metrics()
        .filter(HAS_BOTH_CLASSES)
    )
    return metrics.join(experiments, EXPERIMENT_KEY).selectExpr(
        *EXPERIMENT_KEY,
        "test_subset",
        "model_name",
        "split_name",
        "n",
        "test_prevalence",
        "precision",
        "recall",
        "roc_auc",
        "brier_score",
    )


def scenario_auc_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot ROC AUC by model across the four scenarios, using the latest run of each combination.

    Includes only experiments that trained on the original class distribution and scored both classes.
    """
    runs = read_table(spark, data_dir, "experiments").filter(
        f"training_strategy = 'original' AND {is_in('split_name', SCENARIO_VARIANTS)}"
    )
    scores = lookup_join_materialized(
        read_scores(spark, data_dir), runs, EXPERIMENT_KEY, "left_semi"
    )
    run_metrics = (
        Ranking(scores, EXPERIMENT_KEY)
        .metrics()
        .filter(HAS_BOTH_CLASSES)
        .join(runs, EXPERIMENT_KEY)
    )
    run_struct = "struct(started_at, experiment_id, roc_auc)"
    latest_auc_exprs = {
        name: f"max(if(split_name = '{name}', {run_struct}, NULL)).roc_auc"
        for name in SCENARIO_VARIANTS
    }
    return aggregate(run_metrics, ["model_name"], **latest_auc_exprs)


def _join_scores_to_respondents(
    spark: SparkSession, data_dir: str, respondents: DataFrame
) -> DataFrame:
    scores = read_scores(spark, data_dir).drop("scored_at")
    return lookup_join_materialized(scores, respondents, ["response_id"], "inner")


def _group_metrics(scores: DataFrame, *group_columns: str) -> DataFrame:
    keys = [*EXPERIMENT_KEY, *group_columns]
    metric_columns = [
        "n",
        "positives",
        "mean_predicted",
        "brier_score",
        "recall",
        "roc_auc",
    ]
    return Ranking(scores, keys).metrics().selectExpr(*keys, *metric_columns)


def site_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each experiment by site to identify poor discrimination or calibration.

    Each score is assigned to its response's site. ``roc_auc`` is null for single-class sites.
    """
    sites = read_responses(spark, data_dir).select("response_id", "site_id").dropna()
    return _group_metrics(
        _join_scores_to_respondents(spark, data_dir, sites), "site_id"
    )


def subgroup_model_metrics(
    spark: SparkSession, data_dir: str, features: Sequence[str] = SUBGROUP_FEATURES
) -> DataFrame:
    """Evaluate each experiment by subgroup to identify where the model underperforms.

    A score is counted under each of the coded ``features`` (by default sex, age and income) for
    which its response has a valid answer.
    """
    variables = HEALTH_SURVEY.select(features).features
    if not all(variable.allowed for variable in variables):
        raise UnsupportedAnalysisError(
            "Only coded features divide people into subgroups."
        )
    responses = read_responses(spark, data_dir)
    codes = project(
        responses, "response_id", **nullify_invalid_answers(responses, variables)
    )
    scores = _join_scores_to_respondents(spark, data_dir, codes)
    subgroups = scores.unpivot(
        [*EXPERIMENT_KEY, "y_true", "probability"], features, "feature", "code"
    )
    return _group_metrics(subgroups.filter("code IS NOT NULL"), "feature", "code")


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision without sorting the scores.

    Valid scores are aggregated into about 2,000 bins per experiment, so the shuffle size does not
    grow with the number of scores.
    """
    return sketch_ranking_metrics(read_scores(spark, data_dir), EXPERIMENT_KEY)


def bootstrap_metric_intervals(
    spark: SparkSession, data_dir: str, resamples: int = RESAMPLES
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals to help tell small metric differences from noise.

    Returns three rows per experiment with both classes: ROC AUC, Brier score and accuracy.
    Resampling is seeded, so the intervals are reproducible.
    """
    return bootstrap_intervals(_load_ranking(spark, data_dir), resamples)


def compare_at_own_thresholds(
    exported_metrics: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Look up the exported metrics at each experiment's threshold; ``status`` explains any miss."""
    row_count_expr = " + ".join(CONFUSION_COUNTS)
    metric_columns = [*CONFUSION_COUNTS, "precision", "recall"]
    grids = aggregate(
        exported_metrics,
        EXPERIMENT_KEY,
        n=f"max({row_count_expr})",
        test_prevalence=f"max((false_negatives + true_positives) / ({row_count_expr}))",
        grid=f"collect_list(struct(threshold, {', '.join(metric_columns)}))",
    )
    default_threshold = literal(evaluation.DEFAULT_THRESHOLD)
    thresholds = project(
        experiments,
        *EXPERIMENT_KEY,
        threshold=f"coalesce(threshold, {default_threshold})",
    )
    within_tolerance = (
        f"abs(point.threshold - threshold) <= {literal(evaluation.THRESHOLD_TOLERANCE)}"
    )
    matched = derive(
        thresholds.join(grids, EXPERIMENT_KEY, "left"),
        found=f"get(filter(grid, point -> {within_tolerance}), 0)",
    )
    return matched.selectExpr(
        *EXPERIMENT_KEY,
        "threshold",
        "if(n IS NULL, 'missing_output', if(found IS NULL, 'off_grid', 'ok')) AS status",
        "n",
        "test_prevalence",
        *(f"found.{name}" for name in metric_columns),
    )


def read_back_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the threshold tables, then compare the experiments using only the published files.

    Each registered experiment is reported at its configured threshold, unless nothing was published
    for it (``missing_output``) or the threshold is not in the grid (``off_grid``).
    """
    release_root = f"{resolve_output_dir(spark, output_dir)}/thresholds"
    job_name = "read_back_evaluation"
    draft = Draft(spark, release_root, job_name)
    draft.write("thresholds", threshold_sweep(spark, data_dir), "csv")
    draft.publish(threshold_grid=THRESHOLD_GRID)
    exported_metrics = Release.open(spark, release_root, job_name).table("thresholds")
    return compare_at_own_thresholds(
        exported_metrics, read_table(spark, data_dir, "experiments")
    )
