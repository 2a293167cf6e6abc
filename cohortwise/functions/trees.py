"""Decision trees stored as flat arrays for cheap serialisation and vectorised prediction.

Trees operate on *bins*: a matrix with one row per feature, where each entry is the number of
split thresholds (cuts) below the original value.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np

from cohortwise.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

# Nodes are stored in breadth-first order. Bins above ``cut`` go to the right child, ``left + 1``.
# A leaf is its own left child, with a threshold that no bin exceeds.
NODE_DTYPE = np.dtype(
    [("feature", "<i4"), ("cut", "<i4"), ("left", "<i4"), ("level", "<i4")]
    + [("value", "<f8"), ("gain", "<f8")]
)
NO_SPLIT = 2**31 - 1
# Near the root, comparing entire columns is faster than a per-row node lookup.
TOP_LEVELS = 4
# Split bitmaps (one bit per row and threshold) extend that advantage to more levels. They are
# only worth the memory up to MOST_SIDE_BITS bits per row.
PATH_LEVELS = 7
MOST_SIDE_BITS = 512


def bin_features(
    columns: Iterable[np.ndarray], cuts: Sequence[np.ndarray]
) -> np.ndarray:
    dtype = np.min_scalar_type(max(map(len, cuts)))
    return np.array(
        [np.searchsorted(edges, column) for edges, column in zip(cuts, columns)], dtype
    )


class WordLayout:
    """The bit layout for packing a row's feature bins into words of about ``word_bits`` bits."""

    def __init__(self, widths: Sequence[int], word_bits: int = 63):
        bits = np.array([int(width - 1).bit_length() for width in widths])
        self.widths = np.array(widths)
        self.edges = np.r_[0, np.cumsum(widths)]
        self.word, self.shift = np.zeros((2, len(bits)), np.int64)
        self.mask, self.used_bits = (1 << bits) - 1, []
        for feature in np.argsort(-bits, kind="stable"):
            candidates = (
                i
                for i, n in enumerate(self.used_bits)
                if n + bits[feature] <= word_bits
            )
            word = next(candidates, len(self.used_bits))
            if word == len(self.used_bits):
                self.used_bits.append(0)
            self.word[feature], self.shift[feature] = word, self.used_bits[word]
            self.used_bits[word] += int(bits[feature])

    def narrowed(self, word_bits: int) -> WordLayout:
        return WordLayout(self.widths, word_bits)

    def pack(self, bins: np.ndarray, dtype: np.dtype = np.int64) -> np.ndarray:
        """Pack ``bins`` into a matrix with one row per word."""
        words = np.zeros((len(self.used_bits), bins.shape[1]), dtype)
        for word, shift, column in zip(self.word, self.shift.tolist(), bins):
            words[word] |= column.astype(dtype) << shift
        return words

    def holding(
        self, words: np.ndarray, features: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """For each row, return the packed word containing its current node's split feature."""
        if len(words) == 1:
            return words[0]
        return words[self.word[features[nodes]], np.arange(len(nodes))]


def build_split_bitmaps(bins: np.ndarray, widths: Sequence[int]) -> np.ndarray | None:
    """Return a bitmap of the rows above each feature bin, or None if there are too many bins."""
    if sum(widths) > MOST_SIDE_BITS:
        return None
    cuts = (np.arange(width, dtype=bins.dtype)[:, None] for width in widths)
    return np.vstack(
        [np.packbits(column > edges, axis=1) for column, edges in zip(bins, cuts)]
    )


def make_leaves(
    values: Sequence[float], start_index: int = 0, level: int = 0
) -> np.ndarray:
    """Create leaf nodes numbered from ``start_index``."""
    nodes = np.zeros(len(values), NODE_DTYPE)
    nodes["cut"], nodes["left"] = NO_SPLIT, start_index + np.arange(len(values))
    nodes["level"], nodes["value"] = level, values
    return nodes


def _traverse_top_levels(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return each row's node index after traversing up to ``TOP_LEVELS`` levels."""
    node = np.zeros(bins.shape[1], np.uint8)
    for index, (feature, cut, left, *_) in enumerate(
        tree[: 2**TOP_LEVELS - 1].tolist()
    ):
        if left != index:
            step = (bins[feature] > cut).view(np.uint8)
            step += left - index
            step *= (node == index).view(np.uint8)
            node += step
    return node


class Route:
    """A tree compiled to lookup tables over packed rows, avoiding a bin lookup at each step.

    A *path* has one bit for each of the top levels, set when the row takes the right branch.
    ``ends`` maps each path to the node it reaches.
    """

    def __init__(self, tree: np.ndarray, layout: WordLayout):
        self.tree = tree
        self.layout = layout
        self.features = tree["feature"]
        is_split = tree["cut"] != NO_SPLIT
        shifts = layout.shift.take(self.features)
        self.masks = layout.mask.take(self.features) * is_split << shifts
        self.cuts = tree["cut"] * is_split << shifts
        self.lefts = tree["left"].astype(np.intp)
        self.values = tree["value"].copy()
        self.forks, nodes = [], np.zeros(1, np.intp)
        for _ in range(min(PATH_LEVELS, tree["level"][-1])):
            bitmap_indices = layout.edges[self.features[nodes]] + tree["cut"][nodes]
            self.forks.append(
                np.where(is_split[nodes], bitmap_indices, layout.edges[-1] - 1)
            )
            nodes = np.concatenate(
                [self.lefts[nodes], self.lefts[nodes] + is_split[nodes]]
            )
        self.ends = nodes

    def paths(self, sides: np.ndarray, num_rows: int) -> np.ndarray:
        """Compute each row's path from ``sides``, the output of `build_split_bitmaps`."""
        row_masks = np.empty((len(self.ends), sides.shape[1]), np.uint8)
        row_masks[0], paths = 255, np.zeros(num_rows, np.uint8)
        for splits in self.forks:
            left = row_masks[: len(splits)]
            right = row_masks[len(splits) : 2 * len(splits)]
            sides.take(splits, axis=0, out=right, mode="wrap")
            right &= left
            if splits is not self.forks[-1]:
                left ^= right
            branch_bits = np.unpackbits(np.bitwise_or.reduce(right), count=num_rows)
            branch_bits *= len(splits)
            paths += branch_bits
        return paths

    def follow(
        self,
        bins: np.ndarray,
        words: np.ndarray,
        row_indices: np.ndarray | None = None,
        sides: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the leaf index of each selected row. ``words`` must contain only those rows."""
        top = (
            _traverse_top_levels(self.tree, bins)
            if sides is None
            else self.paths(sides, bins.shape[1])
        )
        node = (
            top if row_indices is None else top.take(row_indices, mode="wrap")
        ).astype(np.intp)
        if sides is not None:
            node = self.ends.take(node, mode="wrap")
        for _ in range(
            TOP_LEVELS if sides is None else PATH_LEVELS, self.tree["level"][-1]
        ):
            bin_bits = self.masks.take(node, mode="wrap")
            margin = self.cuts.take(node, mode="wrap")
            bin_bits &= self.layout.holding(words, self.features, node)
            # Sign-extending (threshold - bin) gives -1 for rows that go right and 0 otherwise.
            margin -= bin_bits
            margin >>= 63
            node = self.lefts.take(node, mode="wrap")
            node -= margin
        return node


def find_leaf_indices(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the leaf index of each row."""
    num_rows, depth = bins.shape[1], tree["level"][-1]
    node = _traverse_top_levels(tree, bins).astype(np.intp)
    if depth > TOP_LEVELS:
        row_indices = np.arange(num_rows)
        offsets = tree["feature"].astype(np.intp) * num_rows
        left_ids = tree["left"].astype(np.intp)
        cuts = tree["cut"].astype(bins.dtype)
        for _ in range(TOP_LEVELS, depth):
            flat_indices = offsets.take(node, mode="wrap")
            flat_indices += row_indices
            goes_right = bins.take(flat_indices, mode="wrap") > cuts.take(
                node, mode="wrap"
            )
            node = left_ids.take(node, mode="wrap")
            node += goes_right
    return node


def sum_tree_predictions(trees: Iterable[np.ndarray], bins: np.ndarray) -> np.ndarray:
    total = np.zeros(bins.shape[1])
    for tree in trees:
        total += tree["value"].take(find_leaf_indices(tree, bins), mode="wrap")
    return total


@dataclass(frozen=True, eq=False)
class Ensemble:
    """A random forest or gradient-boosted tree ensemble.

    Forest leaves hold positive-class probabilities; boosted leaves sum to half the log-odds.
    """

    trees: Sequence[np.ndarray]
    cuts: Sequence[np.ndarray]
    boosted: bool
    parameters: Mapping[str, Any]
    _routes: list[Route] = field(default_factory=list, init=False, repr=False)

    def probabilities(self, columns: Iterable[np.ndarray]) -> np.ndarray:
        """Predict probabilities for a batch, caching the trees' lookup tables on the first call."""
        layout = WordLayout([len(edges) + 1 for edges in self.cuts])
        if not self._routes:
            self._routes[:] = [Route(tree, layout) for tree in self.trees]
        bins = bin_features(columns, self.cuts)
        words = layout.pack(bins)
        total = np.zeros(bins.shape[1])
        bitmaps = build_split_bitmaps(bins, layout.widths)
        for route in self._routes:
            total += route.values.take(
                route.follow(bins, words, sides=bitmaps), mode="wrap"
            )
        return 1 / (1 + np.exp(-2 * total)) if self.boosted else total / len(self.trees)

    # The remaining members mirror MLlib's ensemble API, so callers can inspect either model type.
    @property
    def featureImportances(self) -> np.ndarray:
        """Return each feature's normalised impurity decrease. Forest trees are weighted equally."""
        total = np.zeros(len(self.cuts))
        for tree in self.trees:
            gains = np.bincount(tree["feature"], tree["gain"], len(total))
            total += gains if self.boosted else gains / (gains.sum() or 1.0)
        return total / (total.sum() or 1.0)

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    def getMinInstancesPerNode(self) -> int:
        return self.parameters["minInstancesPerNode"]

    def getFeatureSubsetStrategy(self) -> str:
        return self.parameters.get("featureSubsetStrategy", "all")
