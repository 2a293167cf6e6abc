"""Descriptive statistics for categorical variables, computed from cell counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortwise.functions.estimates import percent
from cohortwise.functions.sql import aggregate, derive, is_in, over_clause, project
from cohortwise.operators.cells import CATEGORY, class_counts
from cohortwise.operators.joins import lookup_join_materialized
from cohortwise.operators.numeric import Distribution
from cohortwise.questionnaire import Questionnaire
from cohortwise.workspace import checkpoint

_CATEGORY_EXPRS = {"category": CATEGORY, "category_label": "coalesce(label, category)"}


def _with_group_totals(
    counts: DataFrame, keys: Sequence[str], **totals: str
) -> DataFrame:
    """Join group aggregates onto each row. Unvalidated answers may have unbounded cardinality."""
    counts_df = checkpoint(counts)
    return lookup_join_materialized(
        counts_df, aggregate(counts_df, keys, **totals), keys
    )


def category_shares(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each category's label, count and percentage of ``group_size``, including nulls."""
    keys = [*by, "variable"]
    counts_df = aggregate(cells, [*keys, "value"], n="sum(n)", label="max(label)")
    with_totals_df = _with_group_totals(counts_df, keys, group_size="sum(n)")
    return project(
        with_totals_df,
        *keys,
        **_CATEGORY_EXPRS,
        n="n",
        percentage=percent("n", "group_size"),
        group_size="group_size",
    )


def prevalence(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the percentage of positives in each labelled category, or null if it is empty."""
    return project(
        class_counts(cells, by),
        *by,
        "variable",
        **_CATEGORY_EXPRS,
        total_observations="negatives + positives",
        target_count="positives",
        target_percentage=percent("positives", "negatives + positives"),
    )


def binary_contingency_tables(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per binary variable with its 2x2 counts by answer (yes, no) and class."""
    return aggregate(
        cells,
        [*by, "variable"],
        yes_positives="sum(if(value = 1 AND target = 1, n, 0))",
        yes_negatives="sum(if(value = 1 AND target = 0, n, 0))",
        no_positives="sum(if(value = 0 AND target = 1, n, 0))",
        no_negatives="sum(if(value = 0 AND target = 0, n, 0))",
    )


def binary_prevalence_gaps(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank binary variables by the absolute difference in prevalence between yes and no."""
    gaps_df = project(
        binary_contingency_tables(cells, by),
        *by,
        feature="variable",
        no_respondents="no_positives + no_negatives",
        yes_respondents="yes_positives + yes_negatives",
        percent_no=percent("no_positives", "no_respondents"),
        percent_yes=percent("yes_positives", "yes_respondents"),
        difference_points="percent_yes - percent_no",
    )
    # Round so that gaps differing only by floating-point error are treated as ties.
    rank_window = over_clause(
        by, "round(abs(difference_points), 11) DESC NULLS LAST, feature"
    )
    return derive(gaps_df, gap_rank=f"row_number() {rank_window}")


def value_shares(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the percentage distribution of values within each class."""
    class_totals = {
        "all_negatives": "sum(negatives)",
        "all_positives": "sum(positives)",
    }
    return derive(
        _with_group_totals(class_counts(cells, by), [*by, "variable"], **class_totals),
        percent_of_negatives=percent("negatives", "all_negatives"),
        percent_of_positives=percent("positives", "all_positives"),
    ).drop("all_negatives", "all_positives")


def class_balance(class_sizes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class percentages, imbalance ratio and balanced weights from ``n`` per ``target``."""
    group_window = over_clause(by)
    return project(
        class_sizes,
        *by,
        "target",
        "n",
        percentage=percent("n", f"sum(n) {group_window}"),
        class_weight=f"sum(n) {group_window} / (n * count(*) {group_window})",
        imbalance_ratio=f"max(n) {group_window} / min(n) {group_window}",
        is_majority=f"row_number() {over_clause(by, 'n DESC, target')} = 1",
    )


def typical_values(
    cells: DataFrame, survey: Questionnaire, by: Sequence[str] = ()
) -> DataFrame:
    """Return each feature's mode if categorical (lowest code on ties) or median if numeric."""
    keys = [*by, "variable"]
    distribution = Distribution(cells, keys)
    is_categorical = is_in("variable", survey.coded)
    defaults_df = project(
        distribution.summary(commonest="min(struct(-n, value)).value"),
        *keys,
        rule_name=f"if({is_categorical}, 'mode', 'median')",
        value=f"if({is_categorical}, commonest, median)",
    )
    return project(
        defaults_df.join(distribution.cells, [*keys, "value"], "left"),
        *by,
        feature="variable",
        rule_name="rule_name",
        default_value="value",
        rows_at_default="coalesce(n, 0)",
    )
