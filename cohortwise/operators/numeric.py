"""Exact summary statistics for numeric variables, computed from value counts (cells).

Spark's built-in ``percentile`` keeps every distinct value of a group in one task's memory. These
operators compute quantiles from range-partitioned cumulative counts instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortwise.errors import InvalidParameterError, UnsupportedAnalysisError
from cohortwise.functions.estimates import percent
from cohortwise.functions.rules import is_finite
from cohortwise.functions.sql import aggregate, derive, literal, over_clause, project
from cohortwise.operators.cells import Variables, aggregate_by_variable
from cohortwise.operators.ordering import Ordering
from cohortwise.questionnaire import Questionnaire

FENCE_IQR_MULTIPLIER = 1.5
# Values within this tolerance of a fence are not treated as outliers.
FENCE_TOLERANCE = 1e-9

BELOW_FENCE = f"lower_boundary - value > {literal(FENCE_TOLERANCE)}"
ABOVE_FENCE = f"value - upper_boundary > {literal(FENCE_TOLERANCE)}"


def require_numeric_variables(survey: Questionnaire, names: Sequence[str]) -> None:
    """Raise if any variable is categorical, since category codes cannot be averaged."""
    categorical = [name for name in names if survey[name].allowed]
    if categorical:
        raise UnsupportedAnalysisError(
            f"{categorical} hold category codes, which cannot be averaged."
        )


def _quantile_expr(quantile: float) -> str:
    """Build SQL that interpolates the sorted values at position ``quantile * (n - 1)``."""
    position = f"{literal(quantile)} * (n_total - 1)"
    lower = f"min(if(n_through > floor({position}), value, NULL))"
    upper = f"min(if(n_through > ceil({position}), value, NULL))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


class Distribution:
    """The ordered finite values of each group, built from one count per group and value."""

    def __init__(self, cells: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self._ordering = Ordering.of(
            cells.filter(is_finite("value")).selectExpr(*keys, "value", "n"),
            self.keys,
            "value",
        )

    @property
    def cells(self) -> DataFrame:
        return self._ordering.rows.selectExpr(*self.keys, "value", "n")

    def summary(self, **extra_aggs: str) -> DataFrame:
        """Compute count, moments, quartiles, range and outlier fences, plus ``extra_aggs``."""
        cumulative_df = self._ordering.running_sums(n="n", amount="n * value").rows
        is_constant = "min(value) = max(value)"
        squares, cubes = (
            f"sum(n * pow(value - amount_total / n_total, {k}))" for k in (2, 3)
        )
        summary_df = aggregate(
            cumulative_df,
            self.keys,
            size="sum(n)",
            mean=f"if({is_constant}, min(value), sum(n * value) / sum(n))",
            variance=f"try_divide(if({is_constant}, 0D, {squares}), sum(n) - 1)",
            skew=f"if({is_constant}, NULL, try_divide({cubes} * sqrt(sum(n)), pow({squares}, 1.5D)))",
            min_value="min(value)",
            q1=_quantile_expr(0.25),
            median=_quantile_expr(0.5),
            q3=_quantile_expr(0.75),
            max_value="max(value)",
            **extra_aggs,
        )
        return derive(
            summary_df.withColumnRenamed("size", "n"),
            std="sqrt(variance)",
            iqr="q3 - q1",
            lower_boundary=f"q1 - {literal(FENCE_IQR_MULTIPLIER)} * iqr",
            upper_boundary=f"q3 + {literal(FENCE_IQR_MULTIPLIER)} * iqr",
        )

    def with_fences(self, df: DataFrame) -> DataFrame:
        """Join each group's outlier fences onto ``df``; see `BELOW_FENCE` and `ABOVE_FENCE`."""
        fences_df = self.summary().select(
            *self.keys, "lower_boundary", "upper_boundary"
        )
        return self._ordering.attach(df, fences_df, self.keys)

    def box_plot(self) -> DataFrame:
        """Return the `summary` with whiskers and the outlier count beyond each fence."""
        summary_df = self.summary().withColumnRenamed("n", "size")
        inlier_value = f"if({BELOW_FENCE} OR {ABOVE_FENCE}, NULL, value)"
        stats_df = aggregate(
            self._ordering.attach(self.cells, summary_df, self.keys),
            self.keys,
            **{
                name: f"max({name})"
                for name in summary_df.columns
                if name not in self.keys
            },
            below_count=f"sum(if({BELOW_FENCE}, n, 0))",
            above_count=f"sum(if({ABOVE_FENCE}, n, 0))",
            lower_whisker=f"least(min({inlier_value}), max(q1))",
            upper_whisker=f"greatest(max({inlier_value}), max(q3))",
        )
        return derive(
            stats_df.withColumnRenamed("size", "n"),
            outlier_count="below_count + above_count",
            flagged_percent=percent("outlier_count", "n"),
        )

    def histogram(self, bins: int) -> DataFrame:
        """Compute equal-width bins per group, including empty bins, with the mean and median."""
        if not isinstance(bins, int) or bins < 1:
            raise InvalidParameterError(
                f"A histogram needs at least one bin, not {bins!r}."
            )
        padding = "if(min_value = max_value, 0.5D, 0D)"
        ranges_df = project(
            self.summary(),
            *self.keys,
            "mean",
            "median",
            low=f"min_value - {padding}",
            high=f"max_value + {padding}",
        )
        binned_df = derive(
            self._ordering.attach(self.cells, ranges_df, self.keys),
            bin=f"int(least(floor(try_divide((value - low) * {bins}, high - low)), {bins - 1}))",
        )
        counts_df = aggregate(binned_df, [*ranges_df.columns, "bin"], n="sum(n)")
        groups_df = aggregate(
            counts_df,
            ranges_df.columns,
            counts="map_from_entries(collect_list(struct(bin, n)))",
        )
        return project(
            derive(groups_df, bin=f"explode(sequence(0, {bins - 1}))"),
            *self.keys,
            "bin",
            bin_lower=f"low + bin * (high - low) / {bins}",
            bin_upper=f"low + (bin + 1) * (high - low) / {bins}",
            n="coalesce(counts[bin], 0)",
            mean="mean",
            median="median",
        )


def compute_moments(
    df: DataFrame, variables: Variables, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mean``, ``variance`` and ``skew`` per variable in one scan, with no sort."""
    return aggregate_by_variable(
        df,
        variables,
        by,
        n="count(value)",
        mean="avg(value)",
        variance="var_samp(value)",
        skew="skewness(value)",
    )


def extreme_values(cells: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` lowest and highest distinct values of one variable, with counts."""

    def get_tail(name: str, ascending: bool) -> DataFrame:
        window = over_clause([], "value" if ascending else "value DESC")
        tail_df = cells.orderBy("value", ascending=ascending).limit(limit)
        return derive(
            tail_df, tail_name=literal(name), tail_rank=f"row_number() {window}"
        )

    return get_tail("lowest", True).union(get_tail("highest", False))
