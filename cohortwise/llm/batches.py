"""Apply Python functions to a text column in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cohortwise.workspace import pickle_module_by_value

CHUNK_BYTES = 1024 * 1024


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into (start, stop) ranges totalling at most ``target_size`` plus one item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return pairwise([*starts, len(sizes)])


def map_text_batches(
    text_col: Column | str, func: Callable[[list[bytes]], Sequence], return_type: str
) -> Column:
    """Apply ``func``, which maps a list of UTF-8 texts to one result each, to a column.

    Each call receives about 1 MiB of text, regardless of the session's Arrow batch size. Texts are
    never split, so a long one can exceed that size. Nulls are passed as empty bytes.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in chunk_ranges(
                pc.binary_length(batch).to_numpy(), CHUNK_BYTES
            ):
                yield pa.array(func(batch[start:stop].to_pylist()), arrow_type)

    column = col(text_col) if isinstance(text_col, str) else text_col
    return apply_in_chunks(coalesce(column.cast("binary"), lit(b"")))


def map_texts(
    text_col: Column | str, func: Callable[[str], object], return_type: str
) -> Column:
    """Apply ``func`` to each decoded text in a column, using `map_text_batches`."""
    return map_text_batches(
        text_col, lambda texts: [func(decoded(t)) for t in texts], return_type
    )


def decoded(text: bytes) -> str:
    """Decode UTF-8, replacing invalid bytes with U+FFFD as Spark's string functions do."""
    return text.decode("utf-8", "replace")


pickle_module_by_value(__name__)
