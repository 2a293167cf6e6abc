"""Deterministic exact-size sampling and class balancing.

Random keys are a hash of the row id and the seed, so samples do not depend on row order,
partitioning or task retries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortwise.errors import DataValidationError, InvalidParameterError
from cohortwise.functions.sql import aggregate, derive, literal, project
from cohortwise.operators.ordering import SLICE, Ordering, slice_count
from cohortwise.operators.validation import require_both_classes
from cohortwise.workspace import repartition_for_compute

DEFAULT_SEED = 42
COPIES_PER_BATCH = 100_000
UNDERSAMPLE = "undersample"
OVERSAMPLE = "oversample"
BITS_PER_PASS = 11


def random_key_expr(columns: Sequence[str], seed: int, salt: str) -> str:
    """Build SQL for a uniform 64-bit key per row. Distinct BIGINT ids never collide.

    Different salts produce independent keys, even with the same seed.
    """
    return f"xxhash64({literal(f'{salt}:{seed}')}, {', '.join(columns)})"


def _collect_bucket_counts(
    keys_df: DataFrame, shift: int
) -> list[tuple[int, int, int]]:
    buckets_df = project(keys_df, "stratum", prefix=f"shiftright(ticket, {shift})")
    counts = aggregate(buckets_df, ["stratum", "prefix"], size="count(*)").toArrow()
    return sorted(zip(*(column.to_pylist() for column in counts.columns)))


def exact_sample_predicate(
    df: DataFrame,
    random_key: str,
    get_quotas: Callable[[Mapping[int, int]], Mapping[int, int]],
    stratum: str = "0",
) -> str:
    """Build a predicate that selects exactly each stratum's quota of rows, by lowest random key.

    ``stratum`` is a low-cardinality integer expression, and ``get_quotas`` maps stratum sizes to
    sample sizes. The cutoff key is found by radix selection, counting keys in successively narrower
    ranges, so rows are neither sorted nor shuffled. ``df`` is scanned a few times.
    """
    keys_df = project(df, stratum=stratum, ticket=random_key)
    shift = 64 - BITS_PER_PASS
    counts = _collect_bucket_counts(keys_df, shift)
    stratum_sizes: Counter[int] = Counter()
    for stratum_id, _, size in counts:
        stratum_sizes[stratum_id] += size
    remaining = Counter(get_quotas(stratum_sizes))
    cutoffs = {}
    while True:
        boundary_filters = {}
        for stratum_id, prefix, size in counts:
            if stratum_id in boundary_filters or not remaining[stratum_id]:
                continue
            if size <= remaining[stratum_id]:
                remaining[stratum_id] -= size
                cutoffs[stratum_id] = ((prefix + 1) << shift) - 1
            else:
                boundary_filters[stratum_id] = (
                    f"(stratum = {stratum_id} AND shiftright(ticket, {shift}) = {prefix}L)"
                )
        if not boundary_filters:
            break
        if not shift:
            raise DataValidationError(
                "Rows cannot be drawn one by one, because their ids repeat."
            )
        shift = max(0, shift - BITS_PER_PASS)
        counts = _collect_bucket_counts(
            keys_df.filter(" OR ".join(boundary_filters.values())), shift
        )
    predicates = (
        f"({stratum} = {stratum_id} AND {random_key} <= {cutoff}L)"
        for stratum_id, cutoff in cutoffs.items()
    )
    return f"({' OR '.join(predicates) or 'false'})"


def mark_sample(
    df: DataFrame, size: int, seed: int = DEFAULT_SEED, id_col: str = "response_id"
) -> DataFrame:
    """Flag exactly ``size`` rows as ``sampled`` without replacement, or all rows if fewer exist."""
    if not isinstance(size, int) or size < 1:
        raise InvalidParameterError(f"A sample has at least one row, not {size!r}.")
    random_key = random_key_expr([id_col], seed, "sample")
    return derive(
        df, sampled=exact_sample_predicate(df, random_key, lambda sizes: {0: size})
    )


def with_random_rank(
    df: DataFrame, random_key: str, num_rows: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, the zero-based row number within each group, ordered by ``random_key``.

    Keys are uniformly distributed, so equal-width key ranges produce balanced slices.
    """
    num_slices = slice_count(df, num_rows)
    slice_expr = f"floor((ticket / pow(2, 64) + 0.5D) * {num_slices})"
    keyed_df = derive(df, ticket=random_key, **{SLICE: slice_expr})
    ranked_df = (
        Ordering(keyed_df, by, "ticket", sliced=num_slices > 1)
        .running_sums(seen="1L")
        .rows
    )
    return project(ranked_df, *df.columns, place="seen_through - 1")


@dataclass(frozen=True)
class BalancedSample:
    """Training rows with a ``copies`` weight, and the class counts before and after balancing."""

    rows: DataFrame
    before: tuple[int, int]
    after: tuple[int, int]


def balance_classes(
    df: DataFrame,
    method: str,
    seed: int = DEFAULT_SEED,
    class_sizes: tuple[int, int] | None = None,
    id_col: str = "response_id",
) -> BalancedSample:
    """Balance the classes of a training set, which must have ``target`` and a unique id.

    ``undersample`` keeps a random subset of the majority class. ``oversample`` resamples the
    minority class with replacement. Already balanced classes are unchanged. Pass ``class_sizes``
    (negatives, positives), if known, to avoid a count.
    """
    if method not in (UNDERSAMPLE, OVERSAMPLE):
        raise InvalidParameterError(
            f"The method is {UNDERSAMPLE} or {OVERSAMPLE}, not {method!r}."
        )
    sizes = class_sizes or tuple(
        aggregate(
            df, negatives="count_if(target = 0)", positives="count_if(target = 1)"
        ).first()
    )
    require_both_classes(*sizes)
    minority_size, majority_size = sorted(sizes)
    minority_label = sizes.index(minority_size)
    random_key = random_key_expr([id_col], seed, method)
    if minority_size == majority_size:
        return BalancedSample(derive(df, copies="1"), sizes, sizes)
    majority_df = df.filter(f"target != {minority_label}")
    if method == UNDERSAMPLE:
        is_sampled = exact_sample_predicate(
            majority_df, random_key, lambda _: {0: minority_size}
        )
        return BalancedSample(
            derive(df, copies=f"int(target = {minority_label} OR {is_sampled})"),
            sizes,
            (minority_size, minority_size),
        )
    sampled_rank = f"pmod({random_key_expr(['id'], seed, 'redraw')}, {minority_size}L)"
    draws_df = project(
        df.sparkSession.range(majority_size - minority_size), place=sampled_rank
    )
    minority_df = with_random_rank(
        df.filter(f"target = {minority_label}"), random_key, minority_size
    ).join(aggregate(draws_df, ["place"], draws="count(*)"), "place", "left")
    oversampled_df = derive(minority_df, copies="int(1 + coalesce(draws, 0))").drop(
        "place", "draws"
    )
    return BalancedSample(
        derive(majority_df, copies="1").unionByName(oversampled_df),
        sizes,
        (majority_size, majority_size),
    )


def explode_numbered_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, replacing that column with a zero-based ``copy_no``.

    Rows with very high counts are first split into batches and repartitioned to avoid skew.
    """
    small_df = derive(
        df.filter(f"copies BETWEEN 1 AND {COPIES_PER_BATCH}"), first_copy="0L"
    )
    batch_starts = f"explode(sequence(0L, bigint(copies) - 1, {COPIES_PER_BATCH}))"
    skewed_df = derive(
        df.filter(f"copies > {COPIES_PER_BATCH}"), first_copy=batch_starts
    )
    batch_end = f"least(first_copy + {COPIES_PER_BATCH}, bigint(copies)) - 1"
    batches_df = small_df.unionByName(
        repartition_for_compute(skewed_df, *skewed_df.columns)
    )
    exploded_df = derive(
        batches_df, copy_no=f"explode(sequence(first_copy, {batch_end}))"
    )
    return exploded_df.drop("first_copy", "copies")


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    return explode_numbered_copies(df).drop("copy_no")
