"""Near-duplicate detection with SimHash, using a grid index over per-segment bit counts.

A 64-bit fingerprint is split into 32 two-bit segments, and the popcount of each is one coordinate
of its *point*. Flipping a bit moves the point by one step, so the Manhattan distance between two
points is a lower bound on the Hamming distance between their fingerprints.

The axes are assigned round-robin to ``max_distance // 2 + 1`` grids of unit cells. Two points within
``max_distance`` are at most one step apart in at least one grid, so joining each cell with itself
and with the next cell along each axis misses no match. Candidate pairs are filtered by the
Manhattan bound over all axes, and then by exact Hamming distance.

At a distance of three bits, about one in 150,000 unrelated pairs becomes a candidate. That is too
many for a very large corpus, where one-bit segments are used instead, doubling the number of axes
and lowering the rate to one in 65 million. Both segment sizes find the same matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from xxhash import xxh64_intdigest

from cohortwise.errors import InvalidParameterError
from cohortwise.functions.sql import aggregate, derive, project
from cohortwise.llm.batches import map_text_batches, chunk_ranges
from cohortwise.llm.columns import (
    TEXT,
    digest,
    let,
    pack_columns,
    index_range,
    unpack_columns,
)
from cohortwise.llm.components import connected_components, spanning_edges
from cohortwise.operators.joins import lookup_join, lookup_join_materialized
from cohortwise.operators.validation import require_columns
from cohortwise.workspace import checkpoint, pickle_module_by_value

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

COARSE_GRID_POINTS = 100_000_000
POINTS_PER_BLOCK = 256
PAIRS_AT_ONCE = 500_000
SHINGLE_BATCH_SIZE = 65_536

_LOW_BITS = 0x5555_5555_5555_5555
_BYTE_LOW_BITS = 0x0101_0101_0101_0101
_VOTES_PER_BYTE = 127
_CELL_KEYS = ["grid", "cell"]
_ROW_KEY = digest(f"concat(coalesce(string(doc_id), ''), ':', {TEXT})")


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a BIGINT.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half the shingles, counting duplicates. A text with too few words is a
    single shingle, and a null text or one without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise InvalidParameterError("A shingle needs at least one word.")
    return map_text_batches(
        text, lambda texts: [_simhash(t, shingle_words) for t in texts], "bigint"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def fingerprint_sql(text: str) -> str:
    """Build the default `fingerprint` as a SQL expression, for plans that avoid Python UDFs.

    The result is null for null text or invalid UTF-8. Shingles are processed in batches small
    enough that each byte of a BIGINT can serve as the counter for one bit without overflowing.
    """
    lowered = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    words = rf"regexp_extract_all({lowered}, '\\S+', 0)"
    num_shingles = (
        f"if(size(words) = 0, 0, greatest(size(words) - {SHINGLE_WORDS - 1}, 1))"
    )
    shingle = ", ".join(f"get(words, at + {offset})" for offset in range(SHINGLE_WORDS))
    batch = f"sequence(start, least(start + {_VOTES_PER_BYTE}, voters) - 1)"
    hashes = f"transform({batch}, at -> xxhash64(concat_ws(' ', {shingle})))"
    packed_counts = f"aggregate(hashes, 0L, (n, one) -> n + (shiftright(one, lane) & {_BYTE_LOW_BITS}L))"
    lanes = let("hashes", hashes, f"transform(sequence(0, 7), lane -> {packed_counts})")
    batch_counts = (
        f"transform(sequence(0, voters - 1, {_VOTES_PER_BYTE}), start -> {lanes})"
    )
    bit_count = "aggregate(tallies, 0L, (n, one) -> n + (shiftright(one[bit & 7], bit & 56) & 255))"
    set_majority_bit = (
        f"(bits, bit) -> bits | if(2 * {bit_count} > voters, shiftleft(1L, bit), 0L)"
    )
    simhash = let(
        "tallies", batch_counts, f"aggregate(sequence(0, 63), 0L, {set_majority_bit})"
    )
    result = let(
        "words", words, let("voters", num_shingles, f"if(voters = 0, 0L, {simhash})")
    )
    return f"if(is_valid_utf8({text}), {result}, NULL)"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for every row.

    Fingerprints that differ in at most ``max_distance`` bits share an edge, and the groups are the
    connected components. A component's id is its smallest ``doc_id``, or null if all its ids are
    null. Duplicate rows are each returned and count towards the size. Texts without words have
    fingerprint 0, which is matched like any other. Other columns are ignored.
    """
    require_columns(docs, ["doc_id", "text"])
    fingerprints = checkpoint(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("node"))
    )
    nodes = _with_component_roots(
        aggregate(fingerprints, ["node"], id="min(doc_id)", n="count(*)"), max_distance
    )
    groups = aggregate(nodes, ["root"], leader="min(id)", size="sum(n)").filter(
        "size > 1"
    )
    node_groups = lookup_join(nodes, groups, ["root"], "inner").select(
        "node", "leader", "size"
    )
    return project(
        lookup_join(fingerprints, node_groups, ["node"]),
        "doc_id",
        fingerprint="node",
        component_id="coalesce(leader, doc_id)",
        component_size="coalesce(size, 1L)",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component of `near_duplicate_groups`, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by a digest of
    the text; among rows with the same id and text, the choice is arbitrary.
    """
    require_columns(docs, ["doc_id", "text"])
    node = fingerprint("text", shingle_words).alias("node")
    fingerprints = checkpoint(
        docs.select("doc_id", expr(_ROW_KEY).alias("row_key"), node)
    )
    first_rows = aggregate(
        fingerprints, ["node"], first="min(struct(doc_id IS NULL, doc_id, row_key))"
    )
    canonical = aggregate(
        _with_component_roots(first_rows, max_distance),
        ["root"],
        row_key="min(first).row_key",
    )
    key_counts = aggregate(fingerprints, ["row_key"], copies="count(*)").join(
        canonical, "row_key", "left"
    )
    duplicate_keys = checkpoint(
        key_counts.filter("root IS NULL OR copies > 1").select("row_key", "root")
    )

    # Join only against keys that are dropped or repeated, so that other rows can bypass the shuffle.
    keyed = pack_columns(docs, row_key=_ROW_KEY)
    deduplicated = lookup_join_materialized(
        keyed, duplicate_keys.drop("root"), ["row_key"], "left_anti", sparse=True
    )
    repeated_canonical = duplicate_keys.filter("root IS NOT NULL").drop("root")
    if not repeated_canonical.isEmpty():
        exact_duplicates = lookup_join_materialized(
            keyed, repeated_canonical, ["row_key"], "left_semi", sparse=True
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["row_key"])
        )
    return unpack_columns(deduplicated)


def _with_component_roots(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Add the connected component's ``root`` to each distinct fingerprint ``node``."""
    if not 0 <= max_distance < 64:
        raise InvalidParameterError("The largest distance must be from 0 to 63 bits.")
    checkpointed = checkpoint(nodes)
    segment_bits = 2 if checkpointed.count() <= COARSE_GRID_POINTS else 1
    edges = build_fingerprint_edges(
        checkpointed.select("node"), max_distance, segment_bits
    )
    roots = connected_components(edges)
    return derive(checkpointed.join(roots, "node", "left"), root="coalesce(root, node)")


def build_fingerprint_edges(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, segment_bits: int = 2
) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct fingerprints in ``node``.

    The edges give the same connected components as all pairs within ``max_distance``. Skewed cells
    are split into blocks that are compared in separate tasks. Each task emits only a spanning
    forest of its verified pairs, which avoids materializing every pair in a dense cluster.
    """
    block_pairs = candidate_block_pairs(nodes, max_distance, segment_bits)
    return block_pairs.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "a bigint, b bigint"
    )


def candidate_block_pairs(
    nodes: DataFrame, max_distance: int, segment_bits: int
) -> DataFrame:
    """Return block pairs (``visitors``, ``residents``) from the same or adjacent grid cells."""
    if segment_bits not in (1, 2):
        raise InvalidParameterError("A segment has one or two bits.")
    num_grids = max_distance // 2 + 1
    segment_mask = 2**segment_bits - 1
    stride = segment_bits * num_grids
    first_grid_mask = np.uint64(
        sum(segment_mask << shift for shift in range(0, 64, stride))
    ).astype(np.int64)
    low = f"(node & {_LOW_BITS}L)"
    high = f"(shiftright(node, 1) & {_LOW_BITS}L)"
    point = (
        "node"
        if segment_bits == 1
        else f"({low} | {high} | shiftleft({low} & {high}, 1))"
    )
    with_grid = derive(nodes, grid=f"explode(sequence(0, {num_grids - 1}))")
    with_cell = derive(
        with_grid,
        cell=f"{point} & shiftleft({first_grid_mask}L, {segment_bits} * grid)",
    )

    block_counts = aggregate(
        with_cell, _CELL_KEYS, blocks=f"int(ceil(count(*) / {POINTS_PER_BLOCK}))"
    )
    skewed_cells = checkpoint(block_counts.filter("blocks > 1"))
    block = "int(pmod(xxhash64(node), coalesce(blocks, 1)))"
    with_block = derive(
        lookup_join_materialized(with_cell, skewed_cells, _CELL_KEYS), block=block
    )
    blocks = checkpoint(
        aggregate(with_block, [*_CELL_KEYS, "block"], residents="collect_list(node)")
    )

    next_cell = f"cell | shiftleft((2 * (shiftright(cell, axis) & 1) + 1) & {segment_mask}, axis)"
    next_cells = (
        f"transform(sequence({segment_bits} * grid, 63, {stride}), axis -> {next_cell})"
    )
    cell_probes = project(
        blocks,
        "grid",
        home="cell",
        home_block="block",
        visitors="residents",
        cell=f"explode(array_union(array(cell), {next_cells}))",
    )
    block_ids = "explode(sequence(0, coalesce(blocks, 1) - 1))"
    block_probes = derive(
        lookup_join_materialized(cell_probes, skewed_cells, _CELL_KEYS), block=block_ids
    ).filter(
        "cell != home OR block > home_block OR (block = home_block AND size(visitors) > 1)"
    )
    return block_probes.join(blocks, [*_CELL_KEYS, "block"]).select(
        "visitors", "residents"
    )


def to_grid_points(fingerprints: np.ndarray) -> np.ndarray:
    """Encode each segment's popcount in unary, so Manhattan distance becomes Hamming distance."""
    low = fingerprints & _LOW_BITS
    high = (fingerprints >> 1) & _LOW_BITS
    return low | high | (low & high) << 1


def _within_hamming_distance(
    a: np.ndarray, b: np.ndarray, max_distance: int
) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left_nodes, right_nodes = (
            column.flatten().to_numpy() for column in batch.columns
        )
        left_sizes, right_sizes = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        left_points = to_grid_points(left_nodes)
        right_points = to_grid_points(right_nodes)
        pair_counts = np.repeat(right_sizes, left_sizes)
        right_ends = np.repeat(np.cumsum(right_sizes), left_sizes)
        for start, stop in chunk_ranges(pair_counts, PAIRS_AT_ONCE):
            counts = pair_counts[start:stop]
            left = np.repeat(np.arange(start, stop), counts)
            right = np.arange(len(left)) + np.repeat(
                right_ends[start:stop] - counts.cumsum(), counts
            )
            in_range = _within_hamming_distance(
                left_points[left], right_points[right], max_distance
            )
            a = left_nodes[left[in_range]]
            b = right_nodes[right[in_range]]
            is_match = _within_hamming_distance(a, b, max_distance)
            yield pa.record_batch(
                list(spanning_edges(a[is_match], b[is_match])), names=["a", "b"]
            )


pickle_module_by_value(__name__)
