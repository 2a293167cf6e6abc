"""Convert wide numeric rows to NumPy. One array column transfers much faster than many columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.functions.sql import aggregate, array_of
from cohortwise.workspace import pickle_module_by_value

pickle_module_by_value(__name__)


def to_arrays(df: DataFrame, expressions: Iterable[str]) -> DataFrame:
    return df.selectExpr(
        f"{array_of(f'double({sql})' for sql in expressions)} AS numbers"
    )


def to_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Convert each `to_arrays` batch to a matrix with one row per expression; nulls become NaN."""
    for batch in filter(len, batches):
        yield batch["numbers"].flatten().to_numpy(zero_copy_only=False).reshape(
            len(batch), -1
        ).T


def cross_products(df: DataFrame, terms: Sequence[str], weight: str) -> np.ndarray:
    """Compute the weighted Gram matrix (X'WX) of ``terms`` over all rows."""
    num_terms = len(terms)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((num_terms, num_terms))
        for matrix in to_matrices(batches):
            gram += (matrix[1:] * matrix[0]) @ matrix[1:].T
        yield pa.record_batch({"place": np.arange(gram.size), "amount": gram.ravel()})

    partials_df = to_arrays(df, [weight, *terms]).mapInArrow(
        sum_partition, "place long, amount double"
    )
    sums = (
        aggregate(partials_df, ["place"], amount="sum(amount)")
        .toArrow()
        .sort_by("place")
    )
    return sums["amount"].to_numpy().reshape(num_terms, num_terms)
