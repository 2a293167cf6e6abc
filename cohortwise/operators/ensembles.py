"""Random forests and gradient-boosted trees, trained level-wise from distributed histograms.

The algorithms follow MLlib, but MLlib processes rows and nodes one object at a time. Here rows are
binned once into blocks with one byte per feature value, and each pass is vectorized over blocks.
Tasks emit only bounded samples, histograms and trees; tree depth bounds the size of the last two.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame

from cohortwise.functions.matrices import to_arrays, to_matrices
from cohortwise.functions.trees import (
    NO_SPLIT,
    PATH_LEVELS,
    Route,
    WordLayout,
    bin_features,
    build_split_bitmaps,
    find_leaf_indices,
    make_leaves,
    sum_tree_predictions,
)
from cohortwise.workspace import checkpoint, pickle_module_by_value

pickle_module_by_value(__name__)

BLOCK_ROWS = 50_000
ROWS_PER_TASK = 2_000_000
# Boosting launches each task hundreds of times. With fewer rows, launch overhead dominates.
LEAST_BOOSTING_TASK_ROWS = 1_000_000
MIN_SPLIT_SAMPLE_SIZE = 10_000
TREES_PER_MARGIN_UPDATE = 5
# Boosting builds one joint histogram per packed word, with about this many index bits per level.
JOINT_BITS = 13
# Forests also use joint histograms near the root, as long as they fit in the CPU cache.
FOREST_JOINT_BITS = 17
# Per-row cost of counting one candidate feature, relative to counting one packed word.
CANDIDATE_COST = 1.7
# Boosting predicts a tree's top levels from a sample to prefetch their histograms in one pass.
GUESSED_LEVELS = 3
GUESS_SAMPLE_ROWS = 50_000
# Bootstrap counts are cached for this many trees, at 4 bits per row. Others resample every pass.
CACHED_BOOTSTRAPS = 100
# Means or gains within this tolerance differ only because of floating-point summation order.
ROUNDING_TOLERANCE = 1e-11

_UNCOMPRESSED = StorageLevel.MEMORY_AND_DISK_DESER
_IN_MEMORY = StorageLevel(
    useDisk=False, useMemory=True, useOffHeap=False, deserialized=True
)
# CDF of Poisson(1), the distribution of a row's count in a bootstrap sample.
_DRAW_SHARES = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


def _compute_thresholds(
    values: np.ndarray, weights: np.ndarray, expected: float, bins: int
) -> np.ndarray:
    """Return midpoints between distinct values, reduced to weighted quantiles if too many."""
    distinct, inverse = np.unique(values[values != 0], return_inverse=True)
    value_weights = np.bincount(inverse, weights[values != 0])
    # As in MLlib, assign the remainder of the expected total weight to the value zero.
    zero_weight = expected - value_weights.sum()
    if zero_weight > ROUNDING_TOLERANCE * expected:
        zero_idx = np.searchsorted(distinct, 0)
        distinct = np.insert(distinct, zero_idx, 0)
        value_weights = np.insert(value_weights, zero_idx, zero_weight)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    cumulative = np.cumsum(value_weights).tolist()
    selected = []
    target = stride = expected / bins
    for idx, (before, after) in enumerate(zip(cumulative, cumulative[1:])):
        if abs(before - target) < abs(after - target):
            selected.append(idx)
            target += stride
    return midpoints[selected]


def find_split_thresholds(
    rows: DataFrame,
    features: Sequence[str],
    weight: str,
    size: int,
    total_weight: float,
    bins: int,
    seed: int,
) -> list[np.ndarray]:
    """Compute each feature's split thresholds from the bounded sample MLlib draws for ``seed``."""
    spark = rows.sparkSession
    fraction = min(1.0, max(bins**2, MIN_SPLIT_SAMPLE_SIZE) / size)
    if fraction < 1:
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = rows._jdf.javaRDD().sample(False, fraction, sample_seed)
        rows = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
        )
    sample = to_arrays(rows, [weight, *features]).toArrow()
    weights, *columns = np.hstack(list(to_matrices(sample.to_batches())))
    return [
        _compute_thresholds(column, weights, fraction * total_weight, bins)
        for column in columns
    ]


def binned_blocks(
    rows: DataFrame, features: Sequence[str], cuts: Sequence[np.ndarray], size: int
) -> RDD:
    """Return checkpointed (id, bins, targets, copies) blocks, determined only by the row layout."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        binned = [
            (
                bin_features(matrix[2:], cuts),
                matrix[0].astype(np.uint8),
                matrix[1].copy(),
            )
            for matrix in to_matrices(batches)
        ]
        num_blocks = math.ceil(
            sum(len(targets) for _, targets, _ in binned) / BLOCK_ROWS
        )
        chunks = (
            np.array_split(np.hstack(arrays), num_blocks, axis=-1)
            for arrays in zip(*binned)
        )
        for block_idx, (bins, targets, copies) in enumerate(zip(*chunks)):
            block_id = (TaskContext.get().partitionId(), block_idx)
            downcast = copies.astype(np.min_scalar_type(int(copies.max())))
            block = (
                block_id,
                bins.copy(),
                targets,
                downcast if (downcast == copies).all() else copies,
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    arrays_df = to_arrays(rows, ["target", "copies", *features])
    blocks_df = checkpoint(arrays_df.mapInArrow(pack_blocks, "block binary"))
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


def task_count(size: int, cores: int, min_rows: int) -> int:
    """Return a task count that fills whole waves, capped at about one task per ``min_rows``."""
    waves = math.ceil(size / (cores * ROWS_PER_TASK))
    return min(waves * cores, math.ceil(size / min_rows))


def repartition_blocks(blocks: RDD, size: int, boosted: bool) -> RDD:
    """Repartition blocks totaling ``size`` rows evenly across tasks, in deterministic order."""
    min_rows = LEAST_BOOSTING_TASK_ROWS if boosted else BLOCK_ROWS
    num_tasks = task_count(size, blocks.context.defaultParallelism, min_rows)
    if num_tasks == 1:
        return blocks.coalesce(1)
    num_parts = blocks.getNumPartitions()
    per_part = math.ceil(size / (num_parts * BLOCK_ROWS))

    # Partitions share a sort order, so same-index blocks hold similar rows and fill fewer cells.
    def assign_partition(block_id: tuple[int, int]) -> int:
        part_id, idx = block_id
        return (
            part_id
            if idx >= per_part
            else (idx * num_parts + part_id) * num_tasks // (per_part * num_parts)
        )

    partitioned = blocks.keyBy(itemgetter(0)).partitionBy(num_tasks, assign_partition)
    return partitioned.values().mapPartitions(partial(sorted, key=itemgetter(0)))


def _last_level_start(tree: np.ndarray) -> int:
    return int(np.searchsorted(tree["level"], tree["level"][-1]))


def _grow_next_level(
    tree: np.ndarray,
    candidates: np.ndarray,
    widths: np.ndarray,
    below: np.ndarray,
    leaf_rows: int,
    bin_indices: np.ndarray | None = None,
) -> np.ndarray:
    """Split each last-level node to maximize variance reduction, taking the first split on ties.

    ``below`` holds the cumulative row count, weight and weighted outcome per bin of each node's
    ``candidates``. If ``bin_indices`` is given, it covers only those bins, which must include each
    candidate's first bin. For two classes, Gini impurity is twice the variance.
    """
    bin_indices = np.arange(below.shape[1]) if bin_indices is None else bin_indices
    edges = np.r_[0, np.cumsum(widths[candidates])]
    ends = np.searchsorted(bin_indices, edges[1:])
    spans = np.diff(ends, prepend=0)
    cells = spans.reshape(candidates.shape).sum(axis=1)
    starts = np.cumsum(cells) - cells
    totals = np.repeat(below[:, ends - 1], spans, axis=1)
    above = totals - below
    with np.errstate(divide="ignore", invalid="ignore"):
        left_mean = below[2] / below[1]
        right_mean = above[2] / above[1]
        is_valid = (np.minimum(below[0], above[0]) >= leaf_rows) & (
            abs(left_mean - right_mean) > ROUNDING_TOLERANCE
        )
        gains = np.where(
            is_valid, below[1] * above[1] / totals[1] * (left_mean - right_mean) ** 2, 0
        )
    max_gains = np.maximum.reduceat(gains, starts)
    tied_best = np.flatnonzero(
        gains >= np.repeat(max_gains * (1 - ROUNDING_TOLERANCE), cells)
    )
    best = tied_best[np.searchsorted(tied_best, starts[max_gains > 0])]
    candidate_idx = np.searchsorted(ends, best, side="right")
    parents = _last_level_start(tree) + np.flatnonzero(max_gains > 0)
    children = make_leaves(
        np.c_[left_mean[best], right_mean[best]].ravel(),
        len(tree),
        tree["level"][-1] + 1,
    )
    grown = np.concatenate([tree, children])
    if len(tree) == 1 and totals[1, 0]:
        grown["value"][0] = totals[2, 0] / totals[1, 0]
    grown["feature"][parents], grown["gain"][parents] = (
        candidates.ravel()[candidate_idx],
        gains[best],
    )
    grown["cut"][parents] = bin_indices[best] - edges[candidate_idx]
    grown["left"][parents] = children["left"][::2]
    return grown


def _draw_sample_counts(size: int, *seeds: int) -> np.ndarray:
    """Draw a Poisson(1) bootstrap count for each row in a block."""
    thresholds = (_DRAW_SHARES * 2**32).astype(np.uint32)
    random_ints = (
        np.random.PCG64(seeds).random_raw(size // 2 + 1).view(np.uint32)[:size]
    )
    draws = np.zeros(size, np.uint8)
    for threshold in thresholds[thresholds <= random_ints.max()]:
        draws += (random_ints >= threshold).view(np.uint8)
    return draws


def _drawn(draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = np.flatnonzero(draws > 0)
    return rows, draws.take(rows, mode="wrap").astype(np.uint32)


def _draw_bootstrap(size: int, *seeds: int) -> tuple[np.ndarray, np.ndarray]:
    """Draw a bootstrap sample of a block and return its row indices and counts."""
    return _drawn(_draw_sample_counts(size, *seeds))


def _with_bootstraps(tree_count: int, seed: int, block: tuple) -> tuple:
    """Replace a block's copies with the first trees' bootstrap counts, packed two per byte."""
    block_id, bins, targets, _ = block
    packed = np.zeros(
        (math.ceil(min(tree_count, CACHED_BOOTSTRAPS) / 2), len(targets)), np.uint8
    )
    for tree_id in range(2 * len(packed)):
        packed[tree_id // 2] += _draw_sample_counts(
            len(targets), seed, 1, tree_id, *block_id
        ) * 16 ** (tree_id % 2)
    return block_id, bins, targets, packed


def _get_sample_counts(block: tuple, seed: int, number: int) -> np.ndarray:
    """Return one tree's `_draw_sample_counts` result for a `_with_bootstraps` block."""
    block_id, _, targets, packed = block
    if number >= 2 * len(packed):
        return _draw_sample_counts(len(targets), seed, 1, number, *block_id)
    return packed[number // 2] // 16 if number % 2 else packed[number // 2] & 15


def _get_bootstrap(
    block: tuple, seed: int, number: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one tree's `_draw_bootstrap` result for a `_with_bootstraps` block."""
    return _drawn(_get_sample_counts(block, seed, number))


def _class_counts(
    drawn: Iterable[tuple], route: Route, candidates: np.ndarray
) -> np.ndarray:
    """Count sampled rows by class, last-level node, candidate feature and bin.

    ``drawn`` holds each block's bins, split bitmaps, words, targets, sampled rows and their counts.
    """
    tree = route.tree
    layout = route.layout
    num_candidates = candidates.shape[1]
    first = _last_level_start(tree)
    spans = layout.widths[candidates]
    size = spans.sum()
    starts = np.cumsum(spans).reshape(spans.shape) - spans
    # Use one compact record per node and class, so one lookup fetches all of a row's candidates.
    # Leaves at earlier levels all map to a single dummy cell.
    limits = {"offset": -2 * size - 1, "mask": layout.mask.max(), "shift": 63}
    fields = [
        (name, np.min_scalar_type(limit), (num_candidates,))
        for name, limit in limits.items()
    ]
    padding = -np.dtype(fields).itemsize % 32
    lookup = np.zeros((len(tree), 2), [*fields, ("padding", np.uint8, (padding,))])
    lookup["offset"][:first] = 2 * size
    lookup["offset"][first:, 0], lookup["offset"][first:, 1] = starts, starts + size
    lookup["mask"][first:] = layout.mask.take(candidates)[:, None]
    lookup["shift"][first:] = layout.shift.take(candidates)[:, None]
    features = np.zeros((num_candidates, 2 * len(tree)), candidates.dtype)
    features[:, 2 * first :: 2] = features[:, 2 * first + 1 :: 2] = candidates.T
    counts = np.zeros(2 * size + 1, np.uint32)
    for bins, bitmaps, words, targets, rows, draws in drawn:
        words = words.take(rows, axis=1, mode="wrap")
        indices = route.follow(bins, words, rows, bitmaps)
        indices += indices
        indices += targets.take(rows, mode="wrap")
        records = lookup.take(indices, mode="wrap")
        for feature, offset, mask, shift in zip(
            features, *(records[name].T for name in limits)
        ):
            cells = layout.holding(words, feature, indices) >> shift
            cells &= mask
            cells += offset
            np.add.at(counts, cells, draws)
    return counts[:-1]


def _choose_joint_layout(
    layout: WordLayout, level: int, rows: int, choices: int
) -> WordLayout | None:
    """Return a level's cheapest joint layout, or None if per-candidate counting is preferable."""

    def estimate_cost(joint_layout: WordLayout) -> int:
        return sum(rows + (2 << bits + level) for bits in joint_layout.used_bits)

    if level > PATH_LEVELS:
        return None
    best = min(
        map(layout.narrowed, range(1, FOREST_JOINT_BITS - level)), key=estimate_cost
    )
    return best if estimate_cost(best) < CANDIDATE_COST * choices * rows else None


def _joint_counts(
    drawn: Iterable[tuple], route: Route, candidates: np.ndarray, layout: WordLayout
) -> np.ndarray:
    """Compute `_class_counts` by marginalizing joint histograms of word, class and path.

    ``drawn`` holds each block's split bitmaps, cell indices without the path offset, and bootstrap
    counts for all rows.
    """
    histograms = [
        np.zeros(2 * len(route.ends) << bits, np.uint32) for bits in layout.used_bits
    ]
    for bitmaps, words, draws in drawn:
        paths = route.paths(bitmaps, len(draws)).astype(np.uint32)
        draws = draws.astype(np.uint32)
        for histogram, word in zip(histograms, words):
            np.add.at(histogram, (word + paths).astype(np.intp), draws)
    by_feature = {}
    for feature in np.lexsort((-layout.mask, -layout.shift)).tolist():
        word = layout.word[feature]
        sums = histograms[word].reshape(
            layout.mask[feature] + 1, -1, 2, len(route.ends)
        )
        sums = sums[: layout.widths[feature]]
        by_feature[feature], histograms[word] = (
            sums.sum(axis, np.uint32) for axis in (1, 0)
        )
    marginals = np.concatenate([by_feature[feature] for feature in sorted(by_feature)])
    spans = layout.widths[candidates]
    bins = np.repeat(
        layout.edges[1:][candidates].ravel() - np.cumsum(spans), spans.ravel()
    )
    paths = np.repeat(np.argsort(route.ends)[-len(candidates) :], spans.sum(axis=1))
    return marginals[bins + np.arange(len(bins)), :, paths].T.ravel()


def _level_counts(
    blocks: Sequence[tuple],
    active_trees: Mapping[int, tuple],
    layout: WordLayout,
    seed: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `_class_counts` per active tree over `_with_bootstraps` blocks. Depths must match."""
    tree, candidates = next(iter(active_trees.values()))
    level = int(tree["level"][-1])
    num_rows = sum(len(block[2]) for block in blocks)
    bitmaps = [build_split_bitmaps(block[1], layout.widths) for block in blocks]
    has_bitmaps = all(bitmap is not None for bitmap in bitmaps)
    joint_layout = (
        _choose_joint_layout(layout, level, num_rows, candidates.shape[1])
        if has_bitmaps
        else None
    )
    words = [
        (
            2 * joint_layout.pack(bins, np.uint32) + targets << level
            if joint_layout
            else layout.pack(bins)
        )
        for _, bins, targets, _ in blocks
    ]
    for tree_id, (tree, candidates) in active_trees.items():
        route = Route(tree, layout)
        if joint_layout:
            samples = zip(
                bitmaps,
                words,
                (_get_sample_counts(block, seed, tree_id) for block in blocks),
            )
            yield tree_id, _joint_counts(samples, route, candidates, joint_layout)
        else:
            samples = (
                (block[1], *packed, block[2], *_get_bootstrap(block, seed, tree_id))
                for block, *packed in zip(blocks, bitmaps, words)
            )
            yield tree_id, _class_counts(samples, route, candidates)


def _compress_histogram(counts: np.ndarray) -> tuple[int, bytes]:
    """Compress a histogram as a nonzero bitmap plus counts, since deep levels are sparse."""
    nonzero = counts > 0
    # Most counts are small, so grouping their bytes by significance improves compression.
    byte_planes = counts.take(np.flatnonzero(nonzero)).view(np.uint8).reshape(-1, 4).T
    payload = np.concatenate([np.packbits(nonzero), *byte_planes])
    return len(payload), pa.compress(payload, "zstd", asbytes=True)


def _merge_histograms(histograms: Iterable[tuple[int, bytes]], size: int) -> np.ndarray:
    """Decompress and sum `_compress_histogram` outputs of ``size`` cells each."""
    counts = np.zeros(size, np.int64)
    bitmap_bytes = math.ceil(size / 8)
    for length, compressed in histograms:
        payload = np.frombuffer(pa.decompress(compressed, length, "zstd"), np.uint8)
        nonzero = np.flatnonzero(np.unpackbits(payload[:bitmap_bytes]).view(bool))
        values = (
            np.stack(payload[bitmap_bytes:].reshape(4, -1), axis=1)
            .ravel()
            .view(np.uint32)
        )
        counts[nonzero] += values
    return counts


def _prune_tree(tree: np.ndarray) -> np.ndarray:
    """Prune splits whose two leaves predict the same class, working bottom-up."""
    tree, keep_mask = tree.copy(), np.ones(len(tree), bool)
    for level in reversed(range(tree["level"][-1])):
        parents = np.flatnonzero((tree["level"] == level) & (tree["cut"] != NO_SPLIT))
        children = tree["left"][parents] + np.array([[0], [1]])
        same_class = np.equal(*(tree["value"][children] > 0.5))
        prunable = same_class & (tree["cut"][children] == NO_SPLIT).all(axis=0)
        merged, keep_mask[children[:, prunable]] = parents[prunable], False
        tree["cut"][merged], tree["left"][merged], tree["gain"][merged] = (
            NO_SPLIT,
            merged,
            0,
        )
    tree["left"] = (np.cumsum(keep_mask) - 1)[tree["left"]]
    return tree[keep_mask]


def grow_forest(
    blocks: RDD,
    cuts: Sequence[np.ndarray],
    class_weights: Sequence[float],
    tree_count: int,
    depth: int,
    leaf_rows: int,
    split_features: int,
    seed: int,
) -> list[np.ndarray]:
    """Train a random forest in one pass per level, bootstrapping all rows separately per tree."""
    widths, seed = np.array([len(thresholds) + 1 for thresholds in cuts]), seed % 2**64
    layout = WordLayout(widths)

    def with_candidates(number: int, tree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.arange(len(widths), dtype=np.min_scalar_type(len(widths)))
        node_features = np.tile(features, (len(tree) - _last_level_start(tree), 1))
        shuffled = np.random.default_rng([seed, 0, number, len(tree)]).permuted(
            node_features, axis=1
        )
        return tree, shuffled[:, :split_features].copy()

    def build_histograms(
        trees_bc, partition: Iterable[tuple]
    ) -> Iterator[tuple[int, tuple]]:
        for tree_id, counts in _level_counts(
            list(partition), trees_bc.value, layout, seed
        ):
            yield tree_id, _compress_histogram(counts)

    def split_nodes(trees_bc, group: tuple[int, Iterable[tuple]]) -> tuple[int, tuple]:
        tree_id, histograms = group
        tree, candidates = trees_bc.value[tree_id]
        edges = np.r_[0, np.cumsum(widths[candidates])]
        counts = _merge_histograms(histograms, 2 * edges[-1]).reshape(2, -1)
        # Skip empty bins: splitting after one gives the same gain as splitting before it.
        keep_mask = counts.any(axis=0)
        keep_mask[edges[:-1]] = True
        bin_indices = np.flatnonzero(keep_mask)
        counts = counts.take(bin_indices, axis=1)
        edges = np.searchsorted(bin_indices, edges)
        cumulative = np.cumsum(counts, axis=1)
        starts = edges[:-1]
        spans = np.diff(edges)
        negatives, positives = cumulative - np.repeat(
            cumulative[:, starts] - counts[:, starts], spans, axis=1
        )
        pos_weight = class_weights[1] * positives
        below = np.array(
            [
                negatives + positives,
                class_weights[0] * negatives + pos_weight,
                pos_weight,
            ]
        )
        grown = _grow_next_level(
            tree, candidates, widths, below, leaf_rows, bin_indices
        )
        if len(grown) == len(tree) or grown["level"][-1] == depth:
            return tree_id, (_prune_tree(grown), None)
        return tree_id, with_candidates(tree_id, grown)

    sc, trees = blocks.context, {}
    active_trees = {
        tree_id: with_candidates(tree_id, make_leaves([0.0]))
        for tree_id in range(tree_count)
    }
    # Cache in memory only: recomputing bootstrap counts is cheaper than spilling them to disk.
    cached = blocks.map(partial(_with_bootstraps, tree_count, seed)).persist(_IN_MEMORY)
    try:
        while active_trees:
            trees_bc = sc.broadcast(active_trees)
            try:
                histograms_rdd = cached.mapPartitions(
                    partial(build_histograms, trees_bc)
                )
                by_tree = histograms_rdd.groupByKey(
                    min(len(active_trees), blocks.getNumPartitions())
                )
                trees |= by_tree.map(partial(split_nodes, trees_bc)).collect()
            finally:
                trees_bc.destroy()
            active_trees = {
                tree_id: state
                for tree_id, state in trees.items()
                if state[1] is not None
            }
    finally:
        cached.unpersist()
    return [trees[tree_id][0] for tree_id in range(tree_count)]


def _unpack_split_bins(
    trees: Iterable[np.ndarray], layout: WordLayout, words: np.ndarray
) -> np.ndarray:
    """Unpack bins for the features that ``trees`` split on, leaving the rest uninitialized."""
    bins = np.empty(
        (len(layout.word), words.shape[1]), np.min_scalar_type(layout.mask.max())
    )
    for feature in {
        f for tree in trees for f in tree["feature"][tree["cut"] != NO_SPLIT].tolist()
    }:
        shift = int(layout.shift[feature])
        mask = int(layout.mask[feature])
        bins[feature] = words[layout.word[feature]] >> shift & mask
    return bins


def _with_margins(
    recent: Sequence[np.ndarray], layout: WordLayout, block: tuple
) -> tuple:
    words, targets, copies, margins = block
    return (
        words,
        targets,
        copies,
        margins
        + sum_tree_predictions(recent, _unpack_split_bins(recent, layout, words)),
    )


def _residual_sums(
    blocks: Iterable[tuple],
    recent: Sequence[np.ndarray],
    tree: np.ndarray,
    nodes: np.ndarray,
    widths: np.ndarray,
    layout: WordLayout,
    class_weights: Sequence[float],
    is_first: bool,
) -> Iterator[np.ndarray]:
    """Yield the row count, weight and weighted residual per bin of ``nodes``.

    The first tree fits the labels. All roots hold the same rows, so later roots sum only residuals.
    """
    slots = np.full(len(tree), -1)
    is_root = len(tree) == 1
    slots[nodes] = np.arange(len(nodes))
    histograms = [np.zeros((3, len(nodes) << bits)) for bits in layout.used_bits]
    for block in blocks:
        if not is_root:
            row_slots = slots.take(
                find_leaf_indices(tree, _unpack_split_bins([tree], layout, block[0])),
                mode="wrap",
            )
            selected = np.flatnonzero(row_slots >= 0)
            row_slots, *block = (
                array.take(selected, axis=-1, mode="wrap")
                for array in (row_slots, *block)
            )
        words, targets, copies, margins = _with_margins(recent, layout, block)
        residuals = signs = 2.0 * targets - 1
        if not is_first:
            residuals = 4 * signs / (1 + np.exp(2 * signs * margins))
        weights = None
        if (copies != 1).any() or tuple(class_weights) != (1, 1):
            weights = copies * np.take(class_weights, targets)
            residuals = residuals * weights
        for word, bits, histogram in zip(words, layout.used_bits, histograms):
            cells = word.astype(np.intp)
            size = histogram.shape[1]
            if not is_root:
                cells += row_slots << bits
            if is_first or not is_root:
                row_counts = np.bincount(cells, minlength=size)
                histogram[0] += row_counts
                histogram[1] += (
                    row_counts if weights is None else np.bincount(cells, weights, size)
                )
            histogram[2] += np.bincount(cells, residuals, size)
    by_feature = {}
    for feature in np.lexsort((-layout.mask, -layout.shift)).tolist():
        word = layout.word[feature]
        sums = histograms[word].reshape(3, len(nodes), layout.mask[feature] + 1, -1)
        by_feature[feature], histograms[word] = sums.sum(axis=3)[
            ..., : widths[feature]
        ], sums.sum(axis=2)
    yield np.concatenate(
        [by_feature[feature] for feature in sorted(by_feature)], axis=2
    )


def _grow_boosted_tree(
    sums_of: Callable[[np.ndarray, np.ndarray], np.ndarray],
    root: np.ndarray,
    widths: np.ndarray,
    depth: int,
    leaf_rows: int,
) -> np.ndarray:
    """Grow a tree from its ``root`` histogram, calling ``sums_of`` for other nodes' histograms.

    Uses histogram subtraction: aggregate the smaller child and derive its sibling from the parent.
    """
    tree, sums, edges = make_leaves([0.0]), root, np.r_[0, np.cumsum(widths)]
    while True:
        first, size = _last_level_start(tree), len(tree)
        below = np.dstack(
            [part.cumsum(axis=2) for part in np.dsplit(sums, edges[1:-1])]
        )
        candidates = np.tile(np.arange(len(widths)), (size - first, 1))
        tree = _grow_next_level(
            tree, candidates, widths, below.reshape(3, -1), leaf_rows
        )
        if len(tree) == size or tree["level"][-1] == depth:
            return tree
        split_idx = np.flatnonzero(tree["cut"][first:size] != NO_SPLIT)
        parents = tree[first + split_idx]
        left_rows = below[0, split_idx, edges[parents["feature"]] + parents["cut"]]
        smaller = parents["left"] - size + (2 * left_rows > below[0, split_idx, -1])
        smaller_sums = sums_of(tree, size + smaller)
        sibling_sums = sums[:, split_idx] - smaller_sums
        sums = np.empty((3, len(tree) - size, edges[-1]))
        sums[:, smaller], sums[:, smaller ^ 1] = smaller_sums, sibling_sums * (
            sibling_sums[0] > 0
        )


def _node_cache_key(tree: np.ndarray, nodes: np.ndarray) -> tuple[bytes, ...]:
    """Build a cache key identifying the rows that a histogram request covers."""
    return tree["feature"].tobytes(), tree["cut"].tobytes(), nodes.tobytes()


class _NodePrefetcher:
    """Predicts which node histograms a boosted tree will need, using a ``fraction`` of the rows.

    Residuals change little between trees, and so does a node's sampling error, so each estimate is
    corrected by the last known error. Actual splits always use full-data histograms: a wrong
    prediction costs an extra pass but never changes the tree.
    """

    def __init__(
        self, sample: tuple, fraction: float, histogram_fn: Callable, grow_fn: Callable
    ):
        self.sample = sample
        self.share = fraction
        self.measure = histogram_fn
        self.grow = grow_fn
        self.estimates, self.errors = {}, {}

    def requests(
        self, node_cache: Mapping[tuple, np.ndarray], is_first: bool
    ) -> dict[tuple, tuple]:
        """Return the (tree, nodes) requests likely to follow those in ``node_cache``."""
        pending, self.estimates = {}, {}

        def estimate(tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            if (key := _node_cache_key(tree, nodes)) in node_cache:
                return node_cache[key]
            (sums,) = self.measure([self.sample], (), tree, nodes, is_first=is_first)
            # Below a node with unknown sampling error, predictions are too unreliable to prefetch.
            if self.share == 1 or pending.keys() <= self.errors.keys():
                pending[key], self.estimates[key] = (tree, nodes), sums / self.share
            return sums / self.share + self.errors.get(key, 0)

        self.grow(estimate, estimate(make_leaves([0.0]), np.array([0])))
        return pending

    def correct(self, node_cache: Mapping[tuple, np.ndarray]) -> None:
        self.errors |= {
            key: node_cache[key] - sums for key, sums in self.estimates.items()
        }


def _sample_block(blocks: RDD, step: int) -> tuple:
    """Collect every ``step``-th row of the packed blocks into a single block."""

    def sample_partition(partition: Iterable[tuple]) -> Iterator[list[np.ndarray]]:
        start = 0
        for block in partition:
            yield [array[..., start::step].copy() for array in block]
            start = (start - len(block[1])) % step

    return tuple(map(np.hstack, zip(*blocks.mapPartitions(sample_partition).collect())))


def boost(
    blocks: RDD,
    cuts: Sequence[np.ndarray],
    class_weights: Sequence[float],
    tree_count: int,
    depth: int,
    leaf_rows: int,
    learning_rate: float,
) -> list[np.ndarray]:
    """Train gradient-boosted trees in at most one pass per tree and level.

    Margins are cached and updated every few trees.
    """
    widths = np.array([len(thresholds) + 1 for thresholds in cuts])
    layout = WordLayout(widths, JOINT_BITS - max(depth - 2, 0))
    word_dtype = np.min_scalar_type(2 ** max(layout.used_bits) - 1)
    histogram_fn = partial(
        _residual_sums, widths=widths, layout=layout, class_weights=class_weights
    )

    def pack_block(block: tuple) -> tuple:
        _, bins, targets, copies = block
        return layout.pack(bins, word_dtype), targets, copies, np.zeros(len(targets))

    def build_histograms(
        recent: tuple, pending: list, is_first: bool, partition: Iterable[tuple]
    ) -> Iterator[list]:
        if len(pending) > 1:
            partition, recent = [
                _with_margins(recent, layout, block) for block in partition
            ], ()
        yield [
            next(histogram_fn(partition, recent, *request, is_first=is_first))
            for request in pending
        ]

    def get_histograms(tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        if (key := _node_cache_key(tree, nodes)) not in node_cache:
            pending = {key: (tree, nodes)} | prefetcher.requests(node_cache, not trees)
            histograms_rdd = cached[-1].mapPartitions(
                partial(build_histograms, recent, [*pending.values()], not trees)
            )
            node_cache.update(
                zip(
                    pending,
                    histograms_rdd.reduce(lambda *sums: list(map(np.add, *sums))),
                )
            )
            # Reuse the previous root's row counts and weights, which do not change between trees.
            if trees and len(tree) == 1:
                node_cache[key][:2] = root[:2]
            prefetcher.correct(node_cache)
        return node_cache[key]

    cached = [blocks.map(pack_block).persist(_UNCOMPRESSED)]
    trees, recent, node_cache = [], (), {}
    grow_tree = partial(_grow_boosted_tree, widths=widths, leaf_rows=leaf_rows)
    try:
        step = math.ceil(
            cached[-1].map(lambda block: len(block[1])).sum() / GUESS_SAMPLE_ROWS
        )
        grow_top_levels = partial(grow_tree, depth=min(depth, GUESSED_LEVELS))
        prefetcher = _NodePrefetcher(
            _sample_block(cached[-1], step), 1 / step, histogram_fn, grow_top_levels
        )
        while len(trees) < tree_count:
            if len(recent) == TREES_PER_MARGIN_UPDATE:
                updated, recent = (
                    cached[-1].map(partial(_with_margins, recent, layout)),
                    (),
                )
                cached.append(updated.persist(_UNCOMPRESSED))
            root = get_histograms(make_leaves([0.0]), np.array([0]))
            if len(cached) > 1:
                cached.pop(0).unpersist()
            tree = grow_tree(get_histograms, root, depth=depth)
            tree["value"] *= learning_rate if trees else 1.0
            trees.append(tree)
            recent += (tree,)
            prefetcher.sample = _with_margins([tree], layout, prefetcher.sample)
            node_cache.clear()
    finally:
        for rdd in cached:
            rdd.unpersist()
    return trees
