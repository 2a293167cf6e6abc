"""DeLong's test for two ROC AUCs measured on the same responses (DeLong et al., 1988).

A score's *placement* is the fraction of the opposite class it is correctly ranked against. The AUC
is the mean placement, and the variance of an AUC difference is derived from the placement
differences. Placements are computed from cumulative counts over sorted scores, which avoids
pairwise comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortwise.functions.distributions import normal_critical_value, normal_p_value
from cohortwise.functions.estimates import DEFAULT_LEVEL
from cohortwise.functions.sql import (
    aggregate,
    derive,
    literal,
    over_clause,
    project,
    union_by_name,
)
from cohortwise.operators.evaluation import (
    ERROR_TOLERANCE,
    class_count_exprs,
    zero_if_negligible,
)
from cohortwise.operators.ordering import (
    BAND,
    IS_SINGLE_VALUE,
    Ordering,
    slice_count,
    with_bands,
)
from cohortwise.workspace import checkpoint

# Bands are hash-partitioned, so use more tasks than slices to keep each task below the slice size.
TASKS_PER_SLICE = 2


def _with_band_placements(
    banded_df: DataFrame, keys: Sequence[str], score_col: str, num_partitions: int
) -> DataFrame:
    """Add ``passed``, the count of lower opposite-class scores in the band; ties count as half."""
    # Both windows share one sort, provided the more specific ordering is used first.
    negatives_first = over_clause(keys, f"{score_col}, y_true")
    by_score = over_clause(keys, score_col)
    ranked_df = derive(
        banded_df.repartition(num_partitions, *keys),
        positives_below=f"sum(y_true) {negatives_first}",
        rank_after_negatives=f"rank() {negatives_first}",
    )
    tied_negatives = f"(rank_after_negatives - rank() {by_score})"
    if_positive = f"sum(1 - y_true) {by_score} - {tied_negatives} / 2"
    if_negative = f"(positives_below + sum(y_true) {by_score}) / 2"
    return project(
        ranked_df,
        *banded_df.columns,
        passed=f"if(y_true = 1, {if_positive}, {if_negative})",
    )


def _with_concordant_counts(
    df: DataFrame, num_rows: int, by: Sequence[str], side: str
) -> DataFrame:
    """Replace one side's score with each row's number of concordant pairs.

    Ties count as half. The materialized ``df`` is bucketed into score bands, and only per-band
    totals are joined back. Ranking within bands takes one shuffle, which single-score bands skip
    because all their rows are tied.
    """
    score_col = f"probability_{side}"
    keys = [*by, BAND]
    banded_df = with_bands(df, score_col, num_rows)
    ordering = Ordering.of(aggregate(banded_df, keys, **class_count_exprs()), by, BAND)
    band_totals_df = project(
        ordering.running_sums(negatives="negatives", positives="positives").rows,
        *keys,
        "negatives",
        "positives",
        negatives_before="negatives_through - negatives",
        positives_onward="positives_total - positives_through + positives",
    )
    num_partitions = TASKS_PER_SLICE * slice_count(df, num_rows)
    ranked_df = _with_band_placements(
        banded_df.filter(f"NOT ({IS_SINGLE_VALUE})"), keys, score_col, num_partitions
    )
    joined_df = ordering.attach(
        union_by_name([ranked_df, banded_df.filter(IS_SINGLE_VALUE)]),
        band_totals_df,
        keys,
    )
    if_positive = "negatives_before + coalesce(passed, negatives / 2)"
    if_negative = "positives_onward - coalesce(passed, positives / 2)"
    concordant_exprs = {f"wins_{side}": f"if(y_true = 1, {if_positive}, {if_negative})"}
    return project(joined_df, *df.drop(score_col).columns, **concordant_exprs)


def compare_areas(
    paired_df: DataFrame, by: Sequence[str], level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Compare the ROC AUCs of ``probability_a`` and ``probability_b`` for the label ``y_true``.

    Groups with fewer than two rows of either class are excluded. ``difference`` is a minus b, and
    ``p_value`` is null when the standard error is zero.
    """
    checkpointed_df = checkpoint(paired_df)
    num_rows = checkpointed_df.count()
    concordant_df = _with_concordant_counts(
        checkpoint(_with_concordant_counts(checkpointed_df, num_rows, by, "a")),
        num_rows,
        by,
        "b",
    )
    stats_df = aggregate(
        concordant_df,
        by,
        **class_count_exprs(),
        **{f"wins_{side}": f"sum(y_true * wins_{side})" for side in "ab"},
        **{
            f"spread_{y}": f"var_samp(if(y_true = {y}, wins_a - wins_b, NULL))"
            for y in (0, 1)
        },
    )
    auc_diff = "(wins_a - wins_b) / negatives / positives"
    variance = "(spread_0 / positives + spread_1 / negatives) / negatives / positives"
    margin = f"{literal(normal_critical_value(level))} * std_error"
    return project(
        stats_df.filter("least(negatives, positives) >= 2"),
        *by,
        "negatives",
        "positives",
        **{f"roc_auc_{side}": f"wins_{side} / negatives / positives" for side in "ab"},
        difference=f"if(abs({auc_diff}) < {literal(ERROR_TOLERANCE)}, 0D, {auc_diff})",
        std_error=zero_if_negligible(f"sqrt({variance})"),
        ci_lower=f"difference - {margin}",
        ci_upper=f"difference + {margin}",
        p_value=normal_p_value("try_divide(difference, std_error)"),
    )
