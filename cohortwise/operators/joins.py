"""Many-to-one lookup joins that handle skewed join keys."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cohortwise.functions.sql import (
    aggregate,
    derive,
    number_array,
    is_in,
    union_by_name,
)
from cohortwise.workspace import checkpoint, shuffle_partitions

BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
HOT_KEY_FRACTION = 0.001
# Shared across all hot keys. Salts are hash-partitioned, so an even distribution needs many.
SALTS_PER_PARTITION = 64
# Maximum number of 64-bit blocks in a Bloom filter. Above the key limit, most rows would pass it.
BLOOM_FILTER_BLOCKS = 2**20
BLOOM_FILTER_MAX_KEYS = 24 * BLOOM_FILTER_BLOCKS

_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\b(map<|variant\b)")


def can_broadcast(df: DataFrame) -> bool:
    """Scan a materialized DataFrame to estimate whether it is small enough to broadcast."""
    width_exprs = [
        f"coalesce(octet_length(string(`{name}`)), 0)"
        for name, dtype in df.dtypes
        if dtype.startswith(_VARIABLE_WIDTH_TYPES)
    ]
    row_bytes = " + ".join([f"{8 * (len(df.columns) + 1)}L", *width_exprs])
    size_bytes = aggregate(df, size=f"coalesce(sum({row_bytes}), 0)").first()["size"]
    return size_bytes <= BROADCAST_THRESHOLD_BYTES


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sparse: bool = False,
) -> DataFrame:
    """Checkpoint ``lookup_df`` and join ``df`` to it; see `lookup_join_materialized`."""
    return lookup_join_materialized(df, checkpoint(lookup_df), keys, how, sparse)


def lookup_join_materialized(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sparse: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per key and be cheap to rescan.

    The lookup table is measured and broadcast if it is small. Otherwise hot keys are salted across
    many tasks, and their lookup rows are replicated for each salt. ``how`` is ``left``, ``inner``,
    ``left_semi`` or ``left_anti``. Join key types must match on both sides.

    Set ``sparse`` if most rows have no match. A bounded-size Bloom filter then keeps unmatched rows
    out of the shuffle, at the cost of an extra scan if they are part of the result.
    """
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    if not sparse or lookup_df.count() > BLOOM_FILTER_MAX_KEYS:
        return salted_join(df, lookup_df, keys, how)
    candidate_df, unmatched_df = split_by_bloom_filter(df, lookup_df, keys)
    joined_df = salted_join(candidate_df, lookup_df, keys, how)
    return (
        joined_df
        if how in ("inner", "left_semi")
        else union_by_name([joined_df, unmatched_df])
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup_df`` and the rest.

    Uses a blocked Bloom filter: a key's hash selects one block and three bits within it.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    block_id = f"pmod(shiftright({key_hash}, 18), {BLOOM_FILTER_BLOCKS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = aggregate(
        derive(lookup_df, key_lane=block_id), ["key_lane"], lane_bits=f"bit_or({mask})"
    )
    probe_df = derive(df, key_lane=block_id).join(
        broadcast(bloom_df), "key_lane", "left"
    )
    unset_bits = f"({mask}) & ~coalesce(lane_bits, 0L)"
    candidate_df, unmatched_df = (
        probe_df.filter(f"({unset_bits}) {op} 0") for op in ("=", "!=")
    )
    return candidate_df.drop(*bloom_df.columns), unmatched_df.drop(*bloom_df.columns)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts hot keys. Join key types must match on both sides."""
    num_salts = salts_per_key(df, keys)
    # Row content and input partition ID are stable across task retries, so the salt is too.
    hashable_cols = (
        f"`{name}`"
        for name, dtype in df.dtypes
        if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
    )
    salt = f"int(pmod(xxhash64({', '.join(hashable_cols)}, spark_partition_id()), {num_salts}))"
    salted_df = derive(df, join_salt=f"if({num_salts} > 1, {salt}, 0)")
    replicated_df = derive(
        lookup_df, join_salt=f"explode(sequence(0, {num_salts} - 1))"
    )
    return salted_df.join(replicated_df, [*keys, "join_salt"], how).drop("join_salt")


def salts_per_key(df: DataFrame, keys: Sequence[str]) -> str:
    """Return a SQL expression for each key's number of salts, proportional to its row count.

    One pass computes evenly spaced quantiles of the key hashes. A hot key spans several quantiles,
    and their number estimates its frequency. All keys share a fixed budget of salts per partition.
    """
    # The quantile sketch stores doubles, which represent a 52-bit hash exactly.
    key_hash = f"shiftright(xxhash64({', '.join(keys)}), 12)"
    num_quantiles = math.ceil(2 / HOT_KEY_FRACTION)
    percentiles = number_array(
        ((i + 0.5) / num_quantiles for i in range(num_quantiles)), "double"
    )
    quantiles_expr = (
        f"percentile_approx({key_hash}, {percentiles}, {5 * num_quantiles})"
    )
    hash_counts = Counter(
        aggregate(df, quantiles=quantiles_expr).first()["quantiles"] or ()
    )
    salts_per_quantile = (
        SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession) / num_quantiles
    )
    salts = {
        key: math.ceil(n * salts_per_quantile)
        for key, n in hash_counts.items()
        if n > 1
    }
    if not salts:
        return "1"
    index = f"int(array_position({number_array(salts, 'bigint')}, {key_hash})) - 1"
    return f"if({is_in(key_hash, salts)}, get({number_array(salts.values(), 'int')}, {index}), 1)"
