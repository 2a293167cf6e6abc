"""Exact out-of-fold isotonic calibration for many groups of scores at once.

The pool adjacent violators algorithm (PAVA) can merge blocks in any order. Each range partition of
a group's sorted scores is therefore pooled in its own task, and a second pass merges the remaining
blocks. That pass is small: ``n`` scores yield at most about ``n ** (2/3)`` distinct rates.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.errors import InvalidParameterError
from cohortwise.functions.sql import aggregate, array_of, binary_search, derive, project
from cohortwise.operators.joins import lookup_join_materialized
from cohortwise.operators.ordering import SLICE, Ordering
from cohortwise.workspace import checkpoint, pickle_module_by_value

pickle_module_by_value(__name__)


def _pool_adjacent_violators(blocks: pa.Table) -> pa.Table:
    """Merge adjacent blocks until the positive rate is strictly increasing."""
    ordered = blocks.sort_by("low")
    n, positives = (ordered[name].to_numpy() for name in ("n", "positives"))
    starts = np.arange(len(n))
    while len(
        boundaries := np.flatnonzero(np.diff(positives / n, prepend=-1) > 0)
    ) < len(n):
        n = np.add.reduceat(n, boundaries)
        positives = np.add.reduceat(positives, boundaries)
        starts = starts[boundaries]
    ends = np.r_[starts[1:], len(ordered)] - 1
    pooled = {"high": ordered["high"].take(ends), "n": n, "positives": positives}
    return pa.table(
        {name: ordered[name].take(starts) for name in ordered.column_names} | pooled
    )


def _fit_calibrators(
    scores_df: DataFrame, group_cols: Sequence[str], num_folds: int
) -> DataFrame:
    """Fit an out-of-fold isotonic curve (``knots`` and ``heights``) for each group and ``fold``."""
    out_of_fold_filters = {"n": "fold != {}", "positives": "fold != {} AND y_true = 1"}
    count_exprs = {
        name: array_of(
            f"count_if({condition.format(fold)})" for fold in range(num_folds)
        )
        for name, condition in out_of_fold_filters.items()
    }
    ordering = Ordering.of(
        aggregate(scores_df, [*group_cols, "probability"], **count_exprs),
        group_cols,
        "probability",
    )
    keys = [*group_cols, "fold"]
    slice_cols = [SLICE] if ordering.sliced else []
    blocks_df = project(
        derive(ordering.rows, fold=f"explode(sequence(0, {num_folds - 1}))"),
        *keys,
        *slice_cols,
        low="probability",
        high="probability",
        n="n[fold]",
        positives="positives[fold]",
    ).filter("n > 0")
    if slice_cols:
        blocks_df = blocks_df.groupBy(*keys, *slice_cols).applyInArrow(
            _pool_adjacent_violators, blocks_df.schema
        )
    blocks_df = blocks_df.groupBy(*keys).applyInArrow(
        _pool_adjacent_violators, blocks_df.schema
    )
    knots_df = derive(
        blocks_df,
        knot="explode(array_distinct(array(low, high)))",
        height="positives / n",
    )
    curves_df = aggregate(
        knots_df, keys, curve="sort_array(collect_list(struct(knot, height)))"
    )
    return checkpoint(
        project(curves_df, *keys, knots="curve.knot", heights="curve.height")
    )


def cross_calibrate(
    scores_df: DataFrame, group_cols: Sequence[str], num_folds: int
) -> DataFrame:
    """Add ``calibrated_probability`` to materialized, valid scores with a zero-based ``fold``.

    The calibrator interpolates linearly between its training scores and is constant outside their
    range. The result is null where the group's other folds are empty.
    """
    if not isinstance(num_folds, int) or num_folds < 2:
        raise InvalidParameterError(
            f"Calibration needs at least two folds, not {num_folds!r}."
        )
    curves_df = _fit_calibrators(scores_df, group_cols, num_folds)
    max_knots = (
        aggregate(curves_df, longest="coalesce(max(size(knots)), 0)").first().longest
    )
    bracketed_df = derive(
        lookup_join_materialized(scores_df, curves_df, [*group_cols, "fold"]),
        **binary_search("knots", "probability", max_knots),
        below="greatest(reached - 1, 0)",
        above="least(reached, size(knots) - 1)",
    )
    fraction = "coalesce(try_divide(probability - knots[below], knots[above] - knots[below]), 0)"
    interpolated = f"heights[below] + {fraction} * (heights[above] - heights[below])"
    calibrated = f"least({interpolated}, heights[above])"
    return project(bracketed_df, *scores_df.columns, calibrated_probability=calibrated)
