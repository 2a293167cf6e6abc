"""Partition documents into size-balanced shards, each covering a narrow range of their metadata.

A k-d tree is built level by level. Each node is split along its widest dimension at the
byte-weighted median, or at the corresponding quantile if it has an odd number of shards. All splits
in a level are found together by iteratively refining distributed histograms, collecting only one
row per node at a time. The final tree is a single SQL expression, so the texts are shuffled once.

A position along a dimension is packed into one BIGINT: the scaled value, then a hash of the text,
then a hash of the id. The hashes break ties, so a skewed value or a group of duplicates that is
larger than many shards can still be split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import NumericType

from cohortwise.errors import InvalidParameterError
from cohortwise.functions.sql import (
    aggregate,
    array_of,
    derive,
    literal,
    number_array,
    over_clause,
    project,
)
from cohortwise.llm.columns import PAYLOAD_COL, TEXT, pack_columns, unpack_columns
from cohortwise.operators.joins import lookup_join
from cohortwise.operators.validation import require_columns
from cohortwise.workspace import checkpoint

DIMENSIONS = ("lang", "n_chars")
ROW_OVERHEAD_BYTES = 8
MAX_SHARDS = 2**18
SLICE_BYTES = 32 * 1024 * 1024

# Allowed split error as a fraction of one shard: by default, and when keeping duplicates together.
PRECISION = 0.001
DUPLICATE_TOLERANCE = 0.01

_VALUE_BITS = 20
_TEXT_BITS = 21
_ID_BITS = 22
_BITS_PER_PASS = 12
_MAX_POSITION = 2**63 - 1


@dataclass
class _KdNode:
    """A node covering ``shards`` shards. Positions up to ``cut`` go left; a leaf points to itself."""

    first_shard: int
    shards: int
    left: int
    axis: int = 0
    cut: int = _MAX_POSITION


@dataclass
class _SplitSearch:
    """The position range containing a split, and how many of its bytes should go to the left."""

    low: int
    high: int
    wanted: int

    @property
    def shift(self) -> int:
        """Number of low bits the next histogram ignores. Duplicates share a bin until isolated."""
        unresolved_bits = (self.low ^ self.high).bit_length()
        return max(
            unresolved_bits - _BITS_PER_PASS,
            _ID_BITS if unresolved_bits > _ID_BITS else 0,
        )


@dataclass
class _KdTree:
    shard_bytes: float
    largest_row: int
    nodes: list[_KdNode] = field(default_factory=list)
    depth: int = 0

    def add(self, first_shard: int, shards: int) -> int:
        self.nodes.append(_KdNode(first_shard, shards, left=len(self.nodes)))
        return len(self.nodes) - 1

    def of_node(self, attribute: str, sql_type: str = "int") -> str:
        return f"{number_array((getattr(node, attribute) for node in self.nodes), sql_type)}[node]"

    def routed(self, df: DataFrame) -> DataFrame:
        """Add a ``node`` column with the index of each row's leaf."""
        goes_right = f"places[{self.of_node('axis')}] > {self.of_node('cut', 'bigint')}"
        step = f"(node, level) -> {self.of_node('left')} + int({goes_right})"
        return derive(df, node=f"aggregate(array_repeat(0, {self.depth}), 0, {step})")

    def grow(self, df: DataFrame, num_axes: int) -> None:
        spans = array_of(
            f"array(min(places[{a}]), max(places[{a}]))" for a in range(num_axes)
        )
        root_widths = []
        while self.nodes[0].shards > 2**self.depth:
            node_stats = aggregate(
                self.routed(df), ["node"], bytes="sum(size)", spans=spans
            ).collect()
            searches = {}
            for stats in node_stats:
                node = self.nodes[stats.node]
                root_widths = root_widths or [
                    _value_width(span) or 1 for span in stats.spans
                ]
                if node.shards > 1:
                    widths = [
                        _value_width(s) / root_width
                        for s, root_width in zip(stats.spans, root_widths)
                    ]
                    node.axis = widths.index(max(widths))
                    left_bytes = stats.bytes * (node.shards // 2) // node.shards
                    searches[stats.node] = _SplitSearch(
                        *stats.spans[node.axis], left_bytes
                    )
            for index, split in sorted(self._medians(df, searches).items()):
                node = self.nodes[index]
                left_shards = node.shards // 2
                node.cut, node.left = split, self.add(node.first_shard, left_shards)
                self.add(node.first_shard + left_shards, node.shards - left_shards)
            self.depth += 1

    def _medians(
        self, df: DataFrame, searches: dict[int, _SplitSearch]
    ) -> dict[int, int]:
        splits = {}
        while searches:
            bins = self._median_bins(df, searches)
            searches = {}
            for node, low, high, bin_bytes, left_bytes in bins:
                tolerance = PRECISION * self.shard_bytes
                if low >> _ID_BITS == high >> _ID_BITS:
                    tolerance = max(
                        DUPLICATE_TOLERANCE * self.shard_bytes, self.largest_row / 2
                    )
                if low == high or min(left_bytes, bin_bytes - left_bytes) <= tolerance:
                    splits[node] = (
                        low - 1 if left_bytes < bin_bytes - left_bytes else high
                    )
                else:
                    searches[node] = _SplitSearch(low, high, left_bytes)
        return splits

    def _median_bins(
        self, df: DataFrame, searches: dict[int, _SplitSearch]
    ) -> list[Row]:
        """Return the histogram bin where the cumulative size reaches each search's target."""
        node_searches = [
            searches.get(index, _SplitSearch(1, 0, 0))
            for index in range(len(self.nodes))
        ]
        low, high, shift, left_bytes = (
            f"{number_array((getattr(search, name) for search in node_searches), 'bigint')}[node]"
            for name in ("low", "high", "shift", "wanted")
        )
        with_position = derive(self.routed(df), place=f"places[{self.of_node('axis')}]")
        bin_expr = f"if(place BETWEEN {low} AND {high}, array(shiftright(place, int({shift}))), NULL)"
        binned = derive(with_position, bin=f"explode({bin_expr})")
        bins = aggregate(
            binned,
            ["node", "bin"],
            low="min(place)",
            high="max(place)",
            size="sum(size)",
        )
        preceding_bytes = f"sum(size) {over_clause(['node'], 'bin')} - size"
        bin_targets = project(
            bins,
            "node",
            "low",
            "high",
            "size",
            wanted=f"{left_bytes} - ({preceding_bytes})",
        )
        return bin_targets.filter("wanted >= 0 AND wanted < size").collect()


def _value_width(span: Sequence[int]) -> int:
    low, high = (position >> (_TEXT_BITS + _ID_BITS) for position in span)
    return high - low


def _coordinate(docs: DataFrame, name: str) -> str:
    """Build a column's coordinate expression. Numbers keep their order; other types are hashed."""
    column = f"`{name}`"
    if isinstance(docs.schema[name].dataType, NumericType):
        return f"if(abs(double({column})) < double('inf'), double({column}) / 2, NULL)"
    return f"double(xxhash64({column}))"


def _encode_position(axis: int, low: float | None, high: float | None) -> str:
    normalized = f"try_divide(coordinates[{axis}] - {literal(low)}, {literal(high)} - {literal(low)})"
    value = f"bigint(coalesce({normalized}, 0) * {2**_VALUE_BITS - 1})"
    text_hash = f"pmod(xxhash64(text_hash, {axis}), {2**_TEXT_BITS})"
    row_hash = f"pmod(xxhash64(row_hash, {axis}), {2**_ID_BITS})"
    return f"shiftleft({value}, {_TEXT_BITS + _ID_BITS}) + shiftleft({text_hash}, {_ID_BITS}) + {row_hash}"


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, replacing existing columns with those names.

    Pass either the number of ``shards`` or the ``target_bytes`` per shard. A row's size is the
    UTF-8 byte length of its text (0 if null) plus 8. Its slot is its zero-based index within the
    shard, in a deterministic pseudo-random order. Rows with identical text and ``dimensions`` share
    a shard, unless that would move a split by more than both 1% of a shard and half the largest
    document.

    Null and non-finite numbers map to the low end of their dimension. Rows with identical id, text
    and dimensions get consecutive slots in one shard. With too few rows, some shards are empty.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise InvalidParameterError(
            "Give either a positive shard count or positive target bytes."
        )
    if not dimensions:
        raise InvalidParameterError("Give at least one metadata dimension.")
    require_columns(docs, ["doc_id", "text", *dimensions])
    axes = range(len(dimensions))
    packed = pack_columns(
        docs,
        size=f"bigint(octet_length({TEXT})) + {ROW_OVERHEAD_BYTES}",
        coordinates=array_of(_coordinate(docs, name) for name in dimensions),
        text_hash=f"xxhash64({TEXT})",
        row_hash=f"xxhash64({TEXT}, doc_id)",
    )
    metadata = checkpoint(packed.drop(PAYLOAD_COL))
    total_bytes, max_row_bytes, ranges = aggregate(
        metadata,
        total="coalesce(sum(size), 0)",
        largest="coalesce(max(size), 0)",
        ranges=array_of(
            f"array(min(coordinates[{a}]), max(coordinates[{a}]))" for a in axes
        ),
    ).first()
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))
    if shards > MAX_SHARDS:
        raise InvalidParameterError(
            f"{shards} shards are more than the {MAX_SHARDS} possible."
        )
    positions = array_of(_encode_position(axis, *ranges[axis]) for axis in axes)
    tree = _KdTree(total_bytes / shards, max_row_bytes)
    tree.add(0, shards)
    tree.grow(derive(metadata, places=positions), len(axes))

    # A shard may be too large for one task, so number and write its rows in ordered slices.
    num_slices = max(1, math.ceil(tree.shard_bytes / SLICE_BYTES))
    keys = ["shard", "shard_slice"]

    def assign_slices(df: DataFrame) -> DataFrame:
        return derive(
            tree.routed(derive(df, places=positions)),
            shard=tree.of_node("first_shard"),
            shard_slice=f"shiftright((shiftright(row_hash, 32) + {2**31}) * {num_slices}, 32)",
        )

    counts = aggregate(assign_slices(metadata), keys, n="count(*)")
    offsets = project(
        counts, *keys, first_slot=f"sum(n) {over_clause(['shard'], 'shard_slice')} - n"
    )
    slot = f"first_slot + row_number() {over_clause(keys, 'row_hash')} - 1"
    return unpack_columns(
        lookup_join(assign_slices(packed), offsets, keys),
        size="size",
        shard="shard",
        slot=slot,
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of `assign_shards` to a new directory at ``path`` and read it back.

    Each shard is a ``shard=N`` partition of Parquet files, with rows sorted by slot.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)
