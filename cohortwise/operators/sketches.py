"""Approximate statistics from bounded-size sketches, for exploring very large tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortwise.functions.packing import BitPacker
from cohortwise.functions.sql import (
    aggregate,
    array_of,
    binary_search,
    derive,
    literal,
    over_clause,
    project,
    struct_of,
)
from cohortwise.operators.evaluation import (
    HAS_BOTH_CLASSES,
    RANKING_METRICS,
    class_count_exprs,
)
from cohortwise.operators.joins import lookup_join_materialized
from cohortwise.operators.ordering import Ordering
from cohortwise.operators.variants import pack_responses
from cohortwise.questionnaire import Questionnaire
from cohortwise.workspace import checkpoint

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 5000
# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# At most 1 / SCORE_QUANTILE_BINS of the positives lie strictly between adjacent bin edges.
SCORE_QUANTILE_BINS = 1024
# An oversized bin is split into this many sub-bins for each quantile it spans.
SUB_BINS_PER_QUANTILE = 8


def sketch_quartiles(
    df: DataFrame, variables: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max per group and variable."""
    summaries = array_of(
        struct_of(
            variable_name=literal(name),
            n=f"count({name})",
            min_value=f"min({name})",
            quartiles=f"percentile_approx({name}, array(0.25D, 0.5D, 0.75D), {QUANTILE_ACCURACY})",
            max_value=f"max({name})",
        )
        for name in variables
    )
    summary_df = aggregate(project(df, *by, **variables), by, summaries=summaries)
    return project(
        summary_df.selectExpr(*by, "inline(summaries)").filter("n > 0"),
        *by,
        "variable_name",
        "n",
        "min_value",
        q1="quartiles[0]",
        median="quartiles[1]",
        q3="quartiles[2]",
        max_value="max_value",
    )


def sketch_profile_growth(
    responses: DataFrame, survey: Questionnaire, period: str
) -> DataFrame:
    """Estimate distinct profiles, feature vectors and cumulative profiles for each period.

    Per-period HyperLogLog sketches are merged, so valid responses are read once and not shuffled.
    """
    key = ", ".join(BitPacker(survey.features).key)
    period_sketches = aggregate(
        pack_responses(responses, survey, period),
        [period],
        row_count="count(*)",
        profiles=f"hll_sketch_agg(xxhash64({key}, target), {HLL_REGISTER_BITS})",
        vectors=f"hll_sketch_agg(xxhash64({key}), {HLL_REGISTER_BITS})",
    )
    cumulative_window = over_clause([], period)
    cumulative_df = derive(
        period_sketches,
        cumulative_rows=f"sum(row_count) {cumulative_window}",
        profiles_so_far=f"hll_union_agg(profiles) {cumulative_window}",
    )
    return project(
        cumulative_df,
        period,
        "row_count",
        "cumulative_rows",
        approx_profiles="least(hll_sketch_estimate(profiles), row_count)",
        approx_feature_vectors="least(hll_sketch_estimate(vectors), approx_profiles)",
        approx_cumulative_profiles="least(hll_sketch_estimate(profiles_so_far), cumulative_rows)",
        approx_duplicate_percent="100 * (1 - approx_profiles / row_count)",
    )


def _binned(scores: DataFrame, bin_edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the ``bin`` of each score. Each edge and each interval between edges is its own bin."""
    max_edges = (2 * SUB_BINS_PER_QUANTILE + 2) * SCORE_QUANTILE_BINS
    return derive(
        lookup_join_materialized(scores, bin_edges, by, "inner"),
        **binary_search("cuts", "probability", max_edges),
        bin="2 * reached - int(get(cuts, reached - 1) <=> probability)",
    )


def _score_bin_edges(positives: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute bin edges (``cuts``) per group, at most one quantile of the positives apart.

    The edges depend only on exact counts. Each pass keeps the bounds of the bins that reach a
    quantile boundary, and splits oversized bins into log-spaced sub-bins.
    """
    binned_df = derive(positives, bin="0")
    while True:
        bins = aggregate(
            binned_df,
            [*by, "bin"],
            n="count(*)",
            low="min(probability)",
            high="max(probability)",
        )
        cumulative_df = Ordering(bins, by, "bin").running_sums(n="n").rows
        quantile_index = f"({{}}) * {SCORE_QUANTILE_BINS} DIV n_total".format
        log_low = "ln(greatest(low, 4.9E-324D))"
        edge_lambda = (
            f"piece -> exp({log_low} + (ln(high) - {log_low}) * piece / pieces)"
        )
        edge_bins = derive(
            cumulative_df.filter(
                f"{quantile_index('n_through')} > {quantile_index('n_through - n')}"
            ),
            is_heavy=f"n * {SCORE_QUANTILE_BINS} > n_total AND low < high",
            pieces=f"{SUB_BINS_PER_QUANTILE} * ({quantile_index('n')} + 1)",
            inner=f"if(is_heavy, transform(sequence(1, pieces - 1), {edge_lambda}), array())",
        )
        edges_expr = "flatten(collect_list(concat(array(low, high), inner)))"
        bin_edges = checkpoint(
            aggregate(
                edge_bins,
                by,
                cuts=f"sort_array(array_distinct({edges_expr}))",
                heavy="any(is_heavy)",
            )
        )
        if bin_edges.filter("heavy").isEmpty():
            return bin_edges
        binned_df = _binned(positives, bin_edges, by)


def sketch_ranking_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate ROC AUC and average precision for each group that has both classes.

    Uses at most about 4,000 bins per group. Regardless of score skew, at most 0.1% of the positives
    share a bin with a different score, which bounds the ROC AUC error at 0.001. The result does not
    depend on row order.
    """
    binned_df = _binned(scores, _score_bin_edges(scores.filter("y_true = 1"), by), by)
    bins = Ordering(
        aggregate(binned_df, [*by, "bin"], **class_count_exprs()),
        by,
        "bin",
        descending=True,
    )
    return aggregate(
        bins.running_sums(negatives="negatives", positives="positives").rows,
        by,
        negatives="sum(negatives)",
        positives="sum(positives)",
        **{f"approx_{name}": sql for name, sql in RANKING_METRICS.items()},
    ).filter(HAS_BOTH_CLASSES)
