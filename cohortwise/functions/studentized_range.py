"""The upper tail of the studentised range, which neither Spark nor Commons Math provides."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from cohortwise.workspace import pickle_module_by_value

pickle_module_by_value(__name__)


def _range_cdf(groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Return grid points and CDF values for the range of ``groups`` standard normal samples."""
    step, half_steps, stride = 0.005, 1600, 20
    grid = np.arange(-half_steps, 3 * half_steps + 1) * step
    normal_cdf = np.array([math.erfc(-z / math.sqrt(2)) / 2 for z in grid])
    min_indices = np.arange(0, 2 * half_steps + 1, stride)
    widths = np.arange(2 * half_steps + 1)
    interval_probs = normal_cdf[min_indices + widths[:, None]] - normal_cdf[min_indices]
    density = np.exp(-grid[min_indices] ** 2 / 2) / math.sqrt(2 * math.pi)
    return widths * step, groups * stride * step * (
        interval_probs ** (groups - 1) @ density
    )


def _upper_tail_probabilities(
    q: pd.Series, groups: pd.Series, dof: pd.Series
) -> pd.Series:
    """Integrate the range's upper tail over the distribution of the sample standard deviation."""
    p_values = np.full(len(q), np.nan)
    for num_groups in groups[q.notna()].unique():
        mask = (q.notna() & (groups == num_groups)).to_numpy()
        dofs = dof.to_numpy(float)[mask, None]
        max_log_std = 5 / np.sqrt(dofs)
        log_std = max_log_std - (2 * max_log_std + 20 / dofs) * np.linspace(0, 1, 400)
        weights = np.exp(dofs * (log_std - np.expm1(2 * log_std) / 2))
        ranges = q.to_numpy(float)[mask, None] * np.exp(log_std)
        cdf = np.interp(ranges, *_range_cdf(int(num_groups)))
        p_values[mask] = 1 - np.average(cdf, weights=weights, axis=1)
    return pd.Series(p_values.clip(0, 1).round(12))


def studentized_range_p_value(q: str, groups: str, dof: str) -> Column:
    """Return the upper-tail probability of column ``q``, to about 1e-6; null if ``q`` is null."""
    return pandas_udf(_upper_tail_probabilities, "double")(q, groups, dof)
