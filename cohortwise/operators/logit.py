"""Logistic regression by Newton's method, with distributed aggregation in Spark.

MLlib's solvers neither return the covariance of the estimates nor detect separation, and they
fit one model per run. Here each pass over the data yields the gradient and information matrix of
*every* requested model, and only those few hundred numbers per model are collected to the driver.

Rows are binomial: ``negatives`` and ``positives`` count the outcomes observed for the row's terms.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.errors import DataValidationError
from cohortwise.functions.matrices import to_arrays, to_matrices
from cohortwise.functions.sql import aggregate
from cohortwise.workspace import checkpoint, pickle_module_by_value

pickle_module_by_value(__name__)

MAX_ITERATIONS = 60
STEP_TOLERANCE = 1e-8
# An information matrix is treated as singular if its min/max eigenvalue ratio is at most this.
SINGULAR_RATIO = 1e-12
BLOCK_ROWS = 50_000
# Rows per chunk, sized so that the design matrix stays in the CPU cache during aggregation.
CACHED_ROWS = 4096


@dataclass(frozen=True)
class LogitSpec:
    """A model specification: training ``samples``, number of leading terms to use, and objective.

    ``penalty`` is the L2 strength: it multiplies half the squared coefficients of the standardised
    terms. ``balanced`` gives both classes the same total weight before applying ``class_weights``.
    """

    samples: tuple[int, ...] = (0,)
    term_count: int | None = None
    penalty: float = 0.0
    balanced: bool = False
    class_weights: tuple[float, float] = (1.0, 1.0)


@dataclass(frozen=True)
class LogitFit:
    """A fitted model. Coefficients apply to the standardised terms, with the intercept first."""

    negatives: int
    positives: int
    means: np.ndarray
    scales: np.ndarray
    coefficients: np.ndarray
    covariance: np.ndarray | None
    log_likelihood: float

    @property
    def converged(self) -> bool:
        """Whether the solver converged to a unique, finite maximum of the likelihood."""
        return self.covariance is not None

    def in_original_units(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the coefficients and their covariance on the original, unstandardised scale."""
        transform = np.linalg.inv(_unstandardise_matrix(self.means, self.scales)).T
        return transform @ self.coefficients, transform @ self.covariance @ transform.T


def _unstandardise_matrix(means: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Return the matrix that maps (1, standardised terms) to (1, original terms)."""
    matrix = np.diag(np.r_[1.0, scales])
    matrix[1:, 0] = means
    return matrix


def _block_totals(block: np.ndarray) -> np.ndarray:
    """Return class counts, followed by the weighted sums and sums of squares of the terms.

    Blocks are transposed: each array row holds one input column.
    """
    weights, terms = block[0] + block[1], block[2:]
    return np.r_[block[:2].sum(axis=1), terms @ weights, terms**2 @ weights]


class _NewtonSolver:
    """Newton's method for one model, updated from sums aggregated by the caller."""

    def __init__(self, spec: LogitSpec, totals: np.ndarray):
        self.spec, self.classes = spec, totals[:2]
        total_count = max(self.classes.sum(), 1.0)
        self.means, mean_squares = (
            totals[2:].reshape(2, -1)[:, : spec.term_count] / total_count
        )
        variances = mean_squares - self.means**2
        self.varies = variances > 1e-13 * mean_squares
        self.scales = np.sqrt(np.where(self.varies, variances, 1.0))
        self.ridge = np.r_[0.0, np.full(len(self.means), spec.penalty)]
        self.done = not self.classes.all()
        counts = np.maximum(self.classes, 1e-9)
        balancing_weights = total_count / (2 * counts) if spec.balanced else np.ones(2)
        self.class_weights = balancing_weights * spec.class_weights
        weighted_counts = counts * self.class_weights
        self.best = np.r_[
            np.log(weighted_counts[1] / weighted_counts[0]), np.zeros(len(self.means))
        ]
        self.best_objective = weighted_counts @ np.log(
            weighted_counts / weighted_counts.sum()
        )
        self.trial = self.best
        self.covariance = None
        self.steps = 0

    def sums(self, block: np.ndarray) -> np.ndarray:
        """Return a block's log-likelihood, gradient and information at the trial coefficients."""
        offsets = range(CACHED_ROWS, block.shape[1], CACHED_ROWS)
        return sum(map(self._piece_sums, np.hsplit(block, offsets)))

    def _piece_sums(self, chunk: np.ndarray) -> np.ndarray:
        design = np.ones((len(self.trial), chunk.shape[1]))
        np.subtract(chunk[2 : len(self.trial) + 1], self.means[:, None], out=design[1:])
        design[1:] *= (self.varies / self.scales)[:, None]
        negatives, positives = chunk[:2] * self.class_weights[:, None]
        log_odds = self.trial @ design
        log_norm = np.log1p(np.exp(-abs(log_odds)))
        log_p1 = np.minimum(log_odds, 0) - log_norm
        log_p0 = np.minimum(-log_odds, 0) - log_norm
        p1, p0 = np.exp(log_p1), np.exp(log_p0)
        gradient = design @ (positives * p0 - negatives * p1)
        design *= np.sqrt((negatives + positives) * p1 * p0)
        information = design @ design.T
        return np.r_[
            positives @ log_p1 + negatives @ log_p0, gradient, information.ravel()
        ]

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step from the trial coefficients, or halve the last step if it overshot."""
        self.steps += 1
        self.done = self.steps >= MAX_ITERATIONS
        objective = sums[0] - self.ridge @ self.trial**2 / 2
        if not objective >= self.best_objective - 1e-10 * abs(self.best_objective):
            self.trial = (self.trial + self.best) / 2
            return
        num_params = len(self.trial)
        information = sums[num_params + 1 :].reshape(num_params, num_params) + np.diag(
            self.ridge
        )
        eigenvalues = np.linalg.eigvalsh(information)
        if not self.spec.penalty and eigenvalues[0] <= SINGULAR_RATIO * eigenvalues[-1]:
            self.done = True
            return
        step = np.linalg.solve(
            information, sums[1 : num_params + 1] - self.ridge * self.trial
        )
        self.best, self.best_objective, self.trial = (
            self.trial,
            objective,
            self.trial + step,
        )
        if np.abs(step).max() <= STEP_TOLERANCE:
            self.done, self.covariance = True, np.linalg.inv(information)

    def result(self) -> LogitFit:
        negatives, positives = (round(count) for count in self.classes)
        return LogitFit(
            negatives,
            positives,
            self.means,
            self.scales,
            self.trial,
            self.covariance,
            float(self.best_objective),
        )


def fit_block(block: np.ndarray, spec: LogitSpec = LogitSpec()) -> LogitFit:
    """Fit one model to an in-memory block whose array rows are negatives, positives and terms."""
    solver = _NewtonSolver(spec, _block_totals(block))
    while not solver.done:
        solver.advance(solver.sums(block))
    return solver.result()


def _compress_block(block: np.ndarray) -> bytes:
    """Compress a block losslessly. Columns that fit in uint8 use one byte per value, not eight."""
    with np.errstate(invalid="ignore"):
        uint8_block = block.astype(np.uint8)
    fits_uint8 = (uint8_block == block).all(axis=1)
    payload = pickle.dumps((fits_uint8, uint8_block[fits_uint8], block[~fits_uint8]))
    return len(payload).to_bytes(8, "little") + pa.compress(
        payload, "lz4", asbytes=True
    )


def _decompress_block(compressed: bytes) -> np.ndarray:
    """Restore a block compressed by `_compress_block`."""
    payload = pa.decompress(
        compressed[8:], int.from_bytes(compressed[:8], "little"), "lz4"
    )
    fits_uint8, uint8_values, float_values = pickle.loads(payload)
    block = np.empty((len(fits_uint8), uint8_values.shape[1]))
    block[fits_uint8], block[~fits_uint8] = uint8_values, float_values
    return block


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows into compressed matrices so that later passes avoid repeating the conversion."""

    def flush(chunks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        matrix = np.hstack(chunks)
        if np.ptp(matrix[0]):
            matrix = matrix[:, np.argsort(matrix[0], kind="stable")]
        for sample_block in np.hsplit(matrix, np.flatnonzero(np.diff(matrix[0])) + 1):
            row = {
                "sample": int(sample_block[0, 0]),
                "content": _compress_block(sample_block[1:]),
            }
            yield pa.RecordBatch.from_pylist([row])

    buffer = []
    for matrix in to_matrices(batches):
        buffer.append(np.ascontiguousarray(matrix))
        if sum(chunk.shape[1] for chunk in buffer) >= BLOCK_ROWS:
            yield from flush(buffer)
            buffer = []
    if buffer:
        yield from flush(buffer)


def _sum_over_blocks(
    blocks_df: DataFrame,
    map_fn: Callable[[int, np.ndarray], Iterable[tuple[int, np.ndarray]]],
) -> dict[int, np.ndarray]:
    """Map each block to (key, vector) pairs with ``map_fn`` and sum them by key in one pass."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for sample_id, content in zip(*batch.columns):
                for key, vector in map_fn(
                    sample_id.as_py(), _decompress_block(content.as_py())
                ):
                    sums[key] = sums.get(key, 0.0) + vector
        for key, vector in sums.items():
            indices = np.arange(len(vector))
            yield pa.record_batch(
                {"slot": indices * 0 + key, "place": indices, "amount": vector}
            )

    partial_sums_df = blocks_df.mapInArrow(
        sum_partition, "slot bigint, place bigint, amount double"
    )
    table = aggregate(
        partial_sums_df, ["slot", "place"], amount="sum(amount)"
    ).toArrow()
    table = table.sort_by([("slot", "ascending"), ("place", "ascending")])
    keys, offsets = np.unique(table["slot"].to_numpy(), return_index=True)
    return dict(zip(keys.tolist(), np.split(table["amount"].to_numpy(), offsets[1:])))


def _init_solvers(
    blocks_df: DataFrame, num_cols: int, specs: Sequence[LogitSpec]
) -> list[_NewtonSolver]:
    """Compute each model's feature scaling and warm-start coefficients in one pass.

    Each task fits its first block locally. Starting from the information-weighted average of these
    fits saves about half of the passes. Model ``i`` sums its totals under key ``2 * i`` and its
    weighted fits under key ``2 * i + 1``.
    """
    fitted_models: set[int] = set()

    def compute_init_stats(
        sample_id: int, block: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        totals = _block_totals(block)
        for model_idx, spec in enumerate(specs):
            if sample_id not in spec.samples:
                continue
            yield 2 * model_idx, totals
            if model_idx in fitted_models or not np.isfinite(totals).all():
                continue
            fitted_models.add(model_idx)
            fit = fit_block(block, replace(spec, penalty=1.0))
            if fit.converged:
                transform = _unstandardise_matrix(fit.means, fit.scales)
                weights = transform @ np.linalg.inv(fit.covariance)
                weighted_fit = np.c_[weights @ fit.coefficients, weights @ transform.T]
                yield 2 * model_idx + 1, weighted_fit.ravel()

    sums = _sum_over_blocks(blocks_df, compute_init_stats)
    if not all(np.isfinite(vector).all() for vector in sums.values()):
        raise DataValidationError(
            "Some rows have a missing or infinite value, or no legal class."
        )
    solvers = []
    for model_idx, spec in enumerate(specs):
        solver = _NewtonSolver(
            spec, sums.get(2 * model_idx, np.zeros(2 * num_cols - 2))
        )
        if 2 * model_idx + 1 in sums:
            inv_transform = np.linalg.inv(
                _unstandardise_matrix(solver.means, solver.scales)
            )
            pooled = inv_transform @ sums[2 * model_idx + 1].reshape(
                len(inv_transform), -1
            )
            solver.trial = np.linalg.lstsq(
                pooled[:, 1:] @ inv_transform.T, pooled[:, 0]
            )[0]
        solvers.append(solver)
    return solvers


def _advance_solvers(blocks_df: DataFrame, solvers: Sequence[_NewtonSolver]) -> None:
    def compute_block_sums(
        sample_id: int, block: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        for model_idx, solver in enumerate(solvers):
            if sample_id in solver.spec.samples:
                yield model_idx, solver.sums(block)

    for model_idx, sums in _sum_over_blocks(blocks_df, compute_block_sums).items():
        solvers[model_idx].advance(sums)


def fit_logits(
    df: DataFrame,
    terms: Sequence[str],
    specs: Mapping[Hashable, LogitSpec],
    sample_expr: str = "0",
) -> dict[Hashable, LogitFit]:
    """Fit several logistic regression models using shared passes over ``df``.

    ``terms`` are SQL expressions, and ``sample_expr`` gives each row's sample ID. Missing values
    raise an error.
    """
    arrays_df = to_arrays(df, [sample_expr, "negatives", "positives", *terms])
    blocks_df = checkpoint(
        arrays_df.mapInArrow(_pack_blocks, "sample long, content binary")
    )
    num_cols = len(terms) + 2
    solvers = _init_solvers(blocks_df, num_cols, list(specs.values()))
    while active_solvers := [solver for solver in solvers if not solver.done]:
        _advance_solvers(blocks_df, active_solvers)
    return {name: solver.result() for name, solver in zip(specs, solvers)}
