"""Evaluate multiple models at once from scored rows with ``y_true`` and ``probability`` columns.

``by`` lists the grouping columns that identify each evaluation. Ranking metrics and curves are
exact: probabilities are aggregated by distinct value and never binned.
"""

from __future__ import annotations

import numbers
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortwise.errors import InvalidParameterError
from cohortwise.functions.estimates import CONFUSION_COUNTS, confusion_metrics
from cohortwise.functions.sql import (
    aggregate,
    array_of,
    derive,
    literal,
    literal_array,
    over_clause,
    project,
    struct_of,
)
from cohortwise.operators.joins import lookup_join
from cohortwise.operators.ordering import SLICE, Ordering
from cohortwise.workspace import checkpoint

DEFAULT_THRESHOLD = 0.5
THRESHOLD_GRID = tuple(percent / 100 for percent in range(10, 91, 5))
THRESHOLD_TOLERANCE = 1e-9
CALIBRATION_BINS = 10
# A calibration bin with fewer scores than this is too noisy to plot.
MIN_WELL_FILLED_BIN_SIZE = 50
ERROR_TOLERANCE = 1e-12

IS_VALID_OUTCOME = "y_true IN (0, 1)"
IS_VALID_PROBABILITY = "probability >= 0 AND probability <= 1"
IS_VALID_SCORE = f"{IS_VALID_OUTCOME} AND {IS_VALID_PROBABILITY}"
HAS_BOTH_CLASSES = "negatives > 0 AND positives > 0"
METRICS = [*confusion_metrics(), "roc_auc", "pr_auc", "brier_score", *CONFUSION_COUNTS]
CALIBRATION_COLUMNS = [
    "bin",
    "bin_lower",
    "bin_upper",
    "n",
    "mean_predicted",
    "observed_frequency",
    "well_filled",
]

_CLASS_COUNT_COLUMNS = ("negatives", "positives")

# These aggregates expect class counts with running sums in descending score order.
RANKING_METRICS = {
    "roc_auc": (
        "try_divide(sum(negatives * (positives_through - positives / 2)), "
        "double(sum(negatives)) * sum(positives))"
    ),
    "pr_auc": (
        "try_divide(sum(positives * (positives_through / (positives_through + negatives_through))),"
        " if(sum(negatives) > 0, sum(positives), 0))"
    ),
}


def require_threshold(threshold: float) -> float:
    if isinstance(threshold, bool) or not isinstance(threshold, numbers.Real):
        raise InvalidParameterError(f"A threshold is a number, not {threshold!r}.")
    if not 0 <= threshold <= 1:
        raise InvalidParameterError(
            f"A threshold lies from 0 to 1, not at {threshold!r}."
        )
    return float(threshold)


def zero_if_negligible(error_expr: str) -> str:
    return f"if({error_expr} < {literal(ERROR_TOLERANCE)}, 0D, {error_expr})"


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(IS_VALID_SCORE)


def get_latest_scores(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the latest valid score per group and ``response_id``, taking the highest on ties."""
    keys = [*by, "response_id"]
    valid_scores = filter_valid_scores(scores).filter("response_id IS NOT NULL")
    latest = aggregate(
        valid_scores, keys, latest="max(struct(scored_at, probability, y_true))"
    )
    return latest.select(*keys, "latest.y_true", "latest.probability")


def with_prediction(
    scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    return derive(
        scores,
        prediction=f"int(probability >= {literal(require_threshold(threshold))})",
    )


def check_scores(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count invalid outcomes, invalid probabilities and the valid rows in each class."""
    return aggregate(
        scores,
        by,
        row_count="count(*)",
        bad_outcomes=f"count_if(({IS_VALID_OUTCOME}) IS NOT TRUE)",
        bad_probabilities=f"count_if(({IS_VALID_PROBABILITY}) IS NOT TRUE)",
        negatives=f"count_if({IS_VALID_PROBABILITY} AND y_true = 0)",
        positives=f"count_if({IS_VALID_PROBABILITY} AND y_true = 1)",
    )


def class_count_exprs(weight: str = "1L") -> dict[str, str]:
    return {
        "negatives": f"sum({weight} * (1 - y_true))",
        "positives": f"sum({weight} * y_true)",
    }


def _aggregate_metrics(
    counts: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    """Compute metrics from class counts with running sums in descending probability order."""
    predicted_positive = f"probability >= {literal(require_threshold(threshold))}"
    total_count = "sum(negatives + positives)"
    squared_error = (
        "negatives * pow(probability, 2) + positives * pow(1 - probability, 2)"
    )
    summary = aggregate(
        counts,
        by,
        n=total_count,
        negatives="sum(negatives)",
        positives="sum(positives)",
        test_prevalence=f"sum(positives) / {total_count}",
        mean_predicted=f"sum((negatives + positives) * probability) / {total_count}",
        brier_score=f"sum({squared_error}) / {total_count}",
        **RANKING_METRICS,
        true_negatives=f"sum(if({predicted_positive}, 0, negatives))",
        false_positives=f"sum(if({predicted_positive}, negatives, 0))",
        false_negatives=f"sum(if({predicted_positive}, 0, positives))",
        true_positives=f"sum(if({predicted_positive}, positives, 0))",
    )
    return derive(summary, **confusion_metrics())


def compute_metrics_by_flag(
    scores: DataFrame, by: Sequence[str], flag: str, weight: str = "1L"
) -> DataFrame:
    """Compute `Ranking.metrics` per ``part``: all rows (0), rows with ``flag`` (1), the rest (2).

    All three subsets share a single sort of the scores. Empty subsets are omitted.
    """
    flagged_exprs = class_count_exprs(f"if({flag}, {weight}, 0L)")
    sum_exprs = class_count_exprs(weight) | {
        f"flagged_{col}": sql for col, sql in flagged_exprs.items()
    }
    keys = [*by, "probability"]
    count_cols = [
        *_CLASS_COUNT_COLUMNS,
        *(f"{col}_through" for col in _CLASS_COUNT_COLUMNS),
    ]
    ordering = Ordering.of(
        aggregate(scores, keys, **sum_exprs), by, "probability", descending=True
    )
    cumulative = ordering.running_sums(**{name: name for name in sum_exprs}).rows
    subsets = array_of(
        struct_of(
            part=str(subset_id), **{name: sql.format(name) for name in count_cols}
        )
        for subset_id, sql in enumerate(["{0}", "flagged_{0}", "{0} - flagged_{0}"])
    )
    counts = cumulative.selectExpr(*keys, f"inline({subsets})").filter(
        "negatives + positives > 0"
    )
    return _aggregate_metrics(counts, [*by, "part"], DEFAULT_THRESHOLD)


class Ranking:
    """Class counts of valid scores per distinct probability, in descending order."""

    def __init__(self, scores: DataFrame, by: Sequence[str] = (), weight: str = "1L"):
        self.by = list(by)
        counts = aggregate(scores, [*by, "probability"], **class_count_exprs(weight))
        self.ordering = Ordering.of(counts, self.by, "probability", descending=True)

    def metrics(self, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
        """Return class counts and all `METRICS`. The AUCs are null unless both classes are present.

        ``roc_auc`` gives ties half credit; ``pr_auc`` is average precision without interpolation.
        """
        cumulative = self.ordering.running_sums(
            negatives="negatives", positives="positives"
        )
        return _aggregate_metrics(cumulative.rows, self.by, threshold)

    def roc_curve(self) -> DataFrame:
        """Return the ROC curve's vertices, numbered from the origin, which has a null threshold."""
        vertices = self._points(
            "negatives = next_negatives AND positives = next_positives"
        )
        point = struct_of(
            point_no="kept_through",
            threshold="probability",
            false_positives="negatives_through",
            true_positives="positives_through",
            false_positive_rate="negatives_through / negatives_total",
            true_positive_rate="positives_through / positives_total",
        )
        origin = struct_of(
            point_no="0L",
            threshold="double(NULL)",
            false_positives="0L",
            true_positives="0L",
            false_positive_rate="0D",
            true_positive_rate="0D",
        )
        return self._with_end_point(vertices, point, origin)

    def precision_recall_curve(self) -> DataFrame:
        """Return the PR curve by ascending threshold, ending at precision 1 and recall 0."""
        vertices = self._points("positives = 0 AND next_positives = 0")
        point = struct_of(
            point_no="kept_total - kept_through",
            threshold="probability",
            precision="positives_through / (positives_through + negatives_through)",
            recall="positives_through / positives_total",
        )
        end_point = struct_of(
            point_no="kept_total", threshold="double(NULL)", precision="1D", recall="0D"
        )
        return self._with_end_point(vertices, point, end_point)

    def _points(self, is_redundant: str) -> DataFrame:
        """Return cumulative counts at the first, last and all non-redundant thresholds."""
        if self.ordering.sliced:
            return self._sliced_points(is_redundant)
        with_next = self.ordering.following(
            next_negatives="negatives", next_positives="positives"
        )
        cumulative = with_next.derive(
            corner=f"bigint(({is_redundant}) IS NOT TRUE)"
        ).running_sums(negatives="negatives", positives="positives")
        is_first = "negatives_through + positives_through = negatives + positives"
        numbered = cumulative.derive(kept=f"if({is_first}, 1L, corner)").running_sums(
            kept="kept"
        )
        return numbered.rows.filter(
            "kept = 1 AND negatives_total > 0 AND positives_total > 0"
        )

    def _slice_outlines(self, is_redundant: str) -> DataFrame:
        """Return each slice's first row, last row and interior vertices, using a single sort."""
        keys = [*self.by, SLICE]
        order = "probability DESC"
        slice_window = over_clause(keys, order)
        running_window = over_clause(keys, order, "ROWS UNBOUNDED PRECEDING")
        cumulative = derive(
            self.ordering.rows,
            **{
                f"{col}_inside": f"sum({col}) {running_window}"
                for col in _CLASS_COUNT_COLUMNS
            },
            **{
                f"opening_{col}": f"first({col}) {running_window}"
                for col in _CLASS_COUNT_COLUMNS
            },
            **{
                f"next_{col}": f"lead({col}) {slice_window}"
                for col in _CLASS_COUNT_COLUMNS
            },
            is_first=f"row_number() {slice_window} = 1",
        )
        flagged = derive(
            cumulative,
            is_last="next_negatives IS NULL",
            is_corner=f"NOT (is_last OR {is_redundant})",
        )
        return derive(
            flagged,
            corners_inside=f"count_if(is_corner) {running_window}",
            opens_flat=f"first(NOT (is_corner OR is_last)) {running_window}",
        ).filter("is_first OR is_corner OR is_last")

    def _sliced_points(self, is_redundant: str) -> DataFrame:
        """Compute `_points` by slice, resolving offsets and boundaries from each one's last row."""
        slice_points = checkpoint(self._slice_outlines(is_redundant))
        group_window = over_clause(self.by, f"{SLICE} DESC")
        count_cols = [*_CLASS_COUNT_COLUMNS, "kept"]
        boundaries = derive(
            slice_points.filter("is_last"),
            **{
                f"next_{col}": f"lead(opening_{col}) {group_window}"
                for col in _CLASS_COUNT_COLUMNS
            },
            is_top=f"row_number() {group_window} = 1",
        )
        flagged = derive(
            boundaries,
            keeps_first="is_top AND opens_flat",
            keeps_last=f"({is_redundant}) IS NOT TRUE OR (is_top AND is_first)",
            kept_inside="corners_inside + int(keeps_first) + int(keeps_last)",
        )
        slice_offsets = project(
            flagged,
            *self.by,
            SLICE,
            "keeps_first",
            "keeps_last",
            **{
                f"{col}_before": f"sum({col}_inside) {group_window} - {col}_inside"
                for col in count_cols
            },
            **{
                f"{col}_total": f"sum({col}_inside) {over_clause(self.by)}"
                for col in count_cols
            },
        ).filter("negatives_total > 0 AND positives_total > 0")
        return derive(
            lookup_join(slice_points, slice_offsets, [*self.by, SLICE], "inner"),
            **{
                f"{col}_through": f"{col}_before + {col}_inside"
                for col in _CLASS_COUNT_COLUMNS
            },
            kept_through="kept_before + int(keeps_first) + corners_inside + int(is_last)",
        ).filter("is_corner OR (is_first AND keeps_first) OR (is_last AND keeps_last)")

    def _with_end_point(
        self, vertices: DataFrame, point: str, end_point: str
    ) -> DataFrame:
        points = f"if(kept_through = 1, array({end_point}, {point}), array({point}))"
        return vertices.selectExpr(*self.by, f"inline({points})")


def threshold_table(
    scores: DataFrame,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = THRESHOLD_GRID,
    weight: str = "1L",
) -> DataFrame:
    """Compute confusion counts and rates at every threshold in one pass over the scores.

    Each score is counted once, bucketed by the number of thresholds it meets or exceeds.
    """
    grid = sorted(set(map(require_threshold, thresholds)))
    if not grid:
        raise InvalidParameterError("At least one threshold is needed.")
    branches = " ".join(
        f"WHEN probability < {literal(t)} THEN {i}" for i, t in enumerate(grid)
    )
    bucket_counts = aggregate(
        derive(scores, reached=f"CASE {branches} ELSE {len(grid)} END"),
        [*by, "reached"],
        **class_count_exprs(weight),
    )
    exploded = aggregate(
        bucket_counts, by, levels="collect_list(struct(reached, negatives, positives))"
    ).selectExpr("*", f"posexplode({literal_array(grid)}) AS (position, threshold)")

    def sum_buckets(col: str, comparison: str) -> str:
        count_expr = f"if(level.reached {comparison} position, level.{col}, 0L)"
        return f"aggregate(levels, 0L, (total, level) -> total + {count_expr})"

    return project(
        exploded,
        *by,
        "threshold",
        true_negatives=sum_buckets("negatives", "<="),
        false_positives=sum_buckets("negatives", ">"),
        false_negatives=sum_buckets("positives", "<="),
        true_positives=sum_buckets("positives", ">"),
        **confusion_metrics(),
    )


def net_benefit(table: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the decision curve (Vickers and Elkin, 2006) from a `threshold_table`.

    Each threshold implies the cost of a false positive relative to a true positive. ``net_benefit``
    is the true positives per row net of that cost, and ``advantage`` is its gain over the better of
    the treat-all and treat-none strategies.
    """

    def benefit_expr(tp: str, fp: str) -> str:
        return f"({tp} - ({fp}) * false_alarm_cost) / ({' + '.join(CONFUSION_COUNTS)})"

    return project(
        table,
        *by,
        "threshold",
        false_alarm_cost="try_divide(threshold, 1 - threshold)",
        net_benefit=benefit_expr("true_positives", "false_positives"),
        net_benefit_flagging_all=benefit_expr(
            "true_positives + false_negatives", "false_positives + true_negatives"
        ),
        advantage="net_benefit - greatest(net_benefit_flagging_all, 0D)",
    )


def filter_by_threshold(table: DataFrame, threshold: float) -> DataFrame:
    """Filter a `threshold_table` to a single threshold, which must be on its grid."""
    threshold_sql = literal(require_threshold(threshold))
    rows = table.filter(
        f"abs(threshold - {threshold_sql}) <= {literal(THRESHOLD_TOLERANCE)}"
    )
    if rows.isEmpty():
        raise InvalidParameterError(
            f"The table has no rows at the threshold {threshold}."
        )
    return rows


def calibration_bin_expr(bins: int = CALIBRATION_BINS) -> str:
    """Return SQL for the equal-width bin of a valid probability; 1 falls in the last bin."""
    if isinstance(bins, bool) or not isinstance(bins, int) or bins < 1:
        raise InvalidParameterError(
            f"Calibration needs at least one bin, not {bins!r}."
        )
    return f"int(least(floor(probability * {bins}), {bins - 1}))"


def compute_calibration_bins(
    scores: DataFrame,
    by: Sequence[str] = (),
    bins: int = CALIBRATION_BINS,
    weight: str = "1L",
) -> DataFrame:
    """Compute the mean predicted probability and observed frequency for each non-empty bin."""
    bin_stats = aggregate(
        derive(scores, bin=calibration_bin_expr(bins)),
        [*by, "bin"],
        n=f"sum({weight})",
        mean_predicted=f"sum({weight} * probability) / sum({weight})",
        observed_frequency=f"sum({weight} * y_true) / sum({weight})",
        squared_error=f"sum({weight} * (probability - y_true) * (probability - y_true))",
    )
    return derive(
        bin_stats,
        bin_lower=f"bin / {bins}",
        bin_upper=f"(bin + 1) / {bins}",
        well_filled=f"n >= {MIN_WELL_FILLED_BIN_SIZE}",
    )


def calibration_summary(bins: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the Brier score and expected calibration error from `compute_calibration_bins`."""
    calibration_error = "sum(n * abs(mean_predicted - observed_frequency)) / sum(n)"
    return aggregate(
        bins,
        by,
        n="sum(n)",
        brier_score=zero_if_negligible("sum(squared_error) / sum(n)"),
        filled_bins="int(count(*))",
        expected_calibration_error=zero_if_negligible(calibration_error),
    )
