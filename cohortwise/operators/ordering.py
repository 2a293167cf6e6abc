"""Cumulative aggregates over arbitrarily large groups.

A window partitioned only by the group keys processes each group in a single task. This module
range-partitions the values into slices of similar size and evaluates the window per slice. A table
with one row per group and slice carries the totals across slices. Quantiles, ranks, curves and
p-value adjustment are all built on this.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from cohortwise.functions.sql import aggregate, derive, over_clause, project
from cohortwise.operators.joins import lookup_join
from cohortwise.workspace import checkpoint, shuffle_partitions

ROWS_PER_SLICE = 250_000
SLICES_PER_SHUFFLE_PARTITION = 8
SAMPLES_PER_SLICE = 32
SLICE = "value_slice"
BAND = "value_band"
IS_SINGLE_VALUE = f"{BAND} % 2 = 1"

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def slice_count(rows: DataFrame, size: int) -> int:
    """Return the slice count for ``size`` rows, capped where more would add no parallelism."""
    partitions = shuffle_partitions(rows.sparkSession)
    return max(
        1,
        min(
            math.ceil(size / ROWS_PER_SLICE), SLICES_PER_SHUFFLE_PARTITION * partitions
        ),
    )


def _cut_points(values_df: DataFrame, size: int, num_slices: int) -> list[float]:
    """Estimate at least one finite split point from a small sample, as in range partitioning."""
    sample = values_df.sample(
        min(1.0, SAMPLES_PER_SLICE * num_slices / size), seed=0
    ).toArrow()[0]
    ordered = sorted(filter(math.isfinite, sample.to_pylist())) or [0]
    return sorted(
        {float(ordered[len(ordered) * i // num_slices]) for i in range(1, num_slices)}
    )


def with_bands(rows: DataFrame, value: str, size: int) -> DataFrame:
    """Add a band number that is non-decreasing in ``value``, which must not be null or NaN.

    ``rows`` should be materialized, and ``size`` is its row count. Split points are chosen as for
    slices, but each gets its own band, for which `IS_SINGLE_VALUE` is true. Any value frequent
    enough to overflow a slice becomes a split point, so the bands between split points stay small
    even on skewed data.
    """
    num_slices = slice_count(rows, size)
    if num_slices == 1:
        return derive(rows, **{BAND: "0"})
    # Add zero to normalize -0.0 to 0.0, since Bucketizer treats them as different values.
    keyed_df = derive(rows, band_key=f"{value} + 0D")
    splits = _cut_points(keyed_df.select("band_key"), size, num_slices)
    upper_splits = [math.nextafter(split, math.inf) for split in splits]
    bucketed_df = Bucketizer(
        splitsArray=[[-math.inf, *edges, math.inf] for edges in (splits, upper_splits)],
        inputCols=["band_key", "band_key"],
        outputCols=["cuts_reached", "cuts_passed"],
    ).transform(keyed_df)
    return project(
        bucketed_df, *rows.columns, **{BAND: "int(cuts_reached + cuts_passed)"}
    )


@dataclass(frozen=True)
class Ordering:
    """Rows ordered by a numeric column within groups.

    When ``sliced`` is true, the rows have a slice number that is non-decreasing in the value.
    Otherwise the total row count is known to fit in a single slice.
    """

    rows: DataFrame
    keys: Sequence[str]
    value: str
    descending: bool = False
    sliced: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], value: str, descending: bool = False
    ) -> Ordering:
        """Split ``rows`` into slices at quantiles of ``value``, which must not be null or NaN.

        Equal values share a slice, so pre-aggregate them to avoid skew. Results do not depend on
        the choice of split points.
        """
        checkpointed_df = checkpoint(rows)
        size = checkpointed_df.count()
        num_slices = slice_count(checkpointed_df, size)
        if num_slices == 1:
            return cls(checkpointed_df, keys, value, descending)
        edges = [
            -math.inf,
            *_cut_points(checkpointed_df.select(value), size, num_slices),
            math.inf,
        ]
        bucketizer = Bucketizer(splits=edges, inputCol=value, outputCol=SLICE)
        return cls(
            bucketizer.transform(checkpointed_df), keys, value, descending, sliced=True
        )

    def running_sums(self, **exprs: str) -> Ordering:
        """Add the inclusive cumulative sum ``<name>_through`` and group total ``<name>_total``."""
        cumulative = self._inside(_CUMULATIVE_FRAME)
        unbounded = self._inside(_UNBOUNDED_FRAME)
        if not self.sliced:
            return self.derive(
                **{
                    f"{name}_through": f"sum({sql}) {cumulative}"
                    for name, sql in exprs.items()
                },
                **{
                    f"{name}_total": f"sum({sql}) {unbounded}"
                    for name, sql in exprs.items()
                },
            )
        slice_aggs, carry_exprs, result_exprs = {}, {}, {}
        for name, sql in exprs.items():
            cumsum_col = f"{name}_through"
            total_col = f"{name}_total"
            slice_aggs[name] = f"sum({sql})"
            carry_exprs[cumsum_col] = f"sum({name}) {self._across(_PRECEDING_FRAME)}"
            carry_exprs[total_col] = f"sum({name}) {self._across(_UNBOUNDED_FRAME)}"
            result_exprs[cumsum_col] = (
                f"sum(if({self.value} IS NULL, {cumsum_col}, {sql})) {cumulative}"
            )
            result_exprs[total_col] = f"first({total_col}) {cumulative}"
        return self._with_carry(slice_aggs, carry_exprs, result_exprs)

    def running_minimum(self, name: str, amount: str) -> Ordering:
        """Add the cumulative minimum of ``amount``, including the current row."""
        cumulative = self._inside(_CUMULATIVE_FRAME)
        if not self.sliced:
            return self.derive(**{name: f"min({amount}) {cumulative}"})
        return self._with_carry(
            {name: f"min({amount})"},
            {name: f"min({name}) {self._across(_PRECEDING_FRAME)}"},
            {name: f"min(if({self.value} IS NULL, {name}, {amount})) {cumulative}"},
        )

    def following(self, **exprs: str) -> Ordering:
        """Add the ``lead`` of each non-null expression; it is null on a group's last row."""
        leads = {name: f"lead({sql}) {self._inside()}" for name, sql in exprs.items()}
        if not self.sliced:
            return self.derive(**leads)
        first_value_agg = "max_by" if self.descending else "min_by"
        cumulative = self._inside(_CUMULATIVE_FRAME)
        return self._with_carry(
            {
                name: f"{first_value_agg}({sql}, {self.value})"
                for name, sql in exprs.items()
            },
            {name: f"lead({name}) {self._across()}" for name in exprs},
            {
                name: f"coalesce({sql}, first({name}) {cumulative})"
                for name, sql in leads.items()
            },
        )

    def derive(self, **exprs: str) -> Ordering:
        return replace(self, rows=derive(self.rows, **exprs))

    def attach(
        self, rows: DataFrame, results_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Inner-join ``rows`` to ``results_df``, which has no more rows than this ordering."""
        if self.sliced:
            return lookup_join(rows, results_df, keys, "inner")
        return rows.join(results_df.hint("broadcast"), list(keys))

    def _direction(self, column: str) -> str:
        return f"{column} {'DESC' if self.descending else 'ASC'} NULLS FIRST"

    def _inside(self, frame: str = "") -> str:
        keys = [*self.keys, SLICE] if self.sliced else self.keys
        return over_clause(keys, self._direction(self.value), frame)

    def _across(self, frame: str = "") -> str:
        return over_clause(self.keys, self._direction(SLICE), frame)

    def _with_carry(
        self,
        slice_aggs: dict[str, str],
        carry_exprs: dict[str, str],
        result_exprs: dict[str, str],
    ) -> Ordering:
        """Evaluate ``result_exprs`` with a temporary sentinel row at the start of each slice.

        The sentinel has a null sort value and holds the aggregates carried from other slices.
        """
        keys = [*self.keys, SLICE]
        sentinels_df = project(
            aggregate(self.rows, keys, **slice_aggs), *keys, **carry_exprs
        )
        union_df = self.rows.unionByName(sentinels_df, allowMissingColumns=True)
        return replace(
            self,
            rows=derive(union_df, **result_exprs).filter(f"{self.value} IS NOT NULL"),
        )
