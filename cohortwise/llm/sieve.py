"""A size-bounded Bloom filter that prunes most of a corpus before the join with a benchmark.

The filter sets one bit per benchmark shingle hash. A document span can match a window only if
enough of its shingles hit the filter, so all other spans are dropped during the scan.
A saturated filter passes more false positives to the exact join, but never changes its result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, explode

from cohortwise.errors import InvalidParameterError
from cohortwise.functions.sql import aggregate, project
from cohortwise.llm.batches import decoded, map_text_batches
from cohortwise.workspace import pickle_module_by_value

BITS_PER_SHINGLE = 64
MAX_FILTER_BITS = 2**28

# Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_HASH_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)


@dataclass(frozen=True)
class WindowRule:
    """Criteria for matching a document span against a benchmark window.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    A span of the same length matches if at least a ``containment`` fraction of the window's
    shingles appear at the same offsets; 1.0 requires an exact match. A window shorter than
    ``shingle_words`` is a single shingle.
    """

    window_words: int = 13
    shingle_words: int = 5
    containment: float = 1.0

    def width(self, length: int) -> int:
        return min(self.shingle_words, length)

    def shingles(self, length: int) -> int:
        return length - self.width(length) + 1

    def needed(self, length: int) -> int:
        return max(1, math.ceil(self.containment * self.shingles(length) - 1e-9))


def validate_window_rule(rule: WindowRule) -> None:
    if min(rule.window_words, rule.shingle_words) < 1 or not 0 < rule.containment <= 1:
        raise InvalidParameterError(
            "Windows and shingles need words; containment is in (0, 1]."
        )


def _split_words(normalized: bytes) -> list[str]:
    return [decoded(word) for word in normalized.split()]


def tokenize_words(text: Column | str) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return map_text_batches(
        text,
        lambda texts: [
            _split_words(raw.translate(_NORMALIZATION_TABLE)) for raw in texts
        ],
        "array<string>",
    )


class _TokenizedBatch:
    """The words of a batch of texts, stored as flat arrays."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(_NORMALIZATION_TABLE)
        in_word = np.frombuffer(self.data, np.uint8) != 32
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.firsts = np.searchsorted(
            self.starts, np.cumsum([0, *(len(t) + 1 for t in texts)])
        )
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.firsts))
        # Hashing only a word's length and first eight bytes is selective enough for a prefilter.
        lengths = (self.ends - self.starts).astype(np.uint64)
        prefixes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[
            self.starts
        ]
        unused_bits = 64 - 8 * np.minimum(lengths, 8)
        self.hashes = (
            prefixes << unused_bits >> unused_bits
        ) * _HASH_MULTIPLIER + lengths

    def shingle_bits(self, width: int, filter_bits: int) -> np.ndarray:
        """Return the filter bit index of the shingle starting at each word."""
        mixed = np.zeros(max(0, len(self.hashes) - width + 1), np.uint64)
        for offset in range(width):
            mixed = (
                mixed ^ (mixed >> 29) ^ self.hashes[offset : offset + len(mixed)]
            ) * _HASH_MULTIPLIER
        return (mixed >> (65 - filter_bits.bit_length())).astype(np.int64)


def _item_filter_bits(
    texts: Sequence[bytes], rule: WindowRule, filter_bits: int
) -> list[np.ndarray]:
    tokenized = (_TokenizedBatch([text]) for text in texts)
    return [
        words.shingle_bits(rule.width(len(words.starts)), filter_bits)
        for words in tokenized
    ]


def _prefilter_batch(
    texts: Sequence[bytes],
    bitmap: np.ndarray,
    rule: WindowRule,
    window_lengths: Sequence[int],
):
    words = _TokenizedBatch(texts)
    window_ends = np.zeros(len(words.starts), np.int64)
    cumulative_hits = {}
    for width in set(map(rule.width, window_lengths)):
        index = words.shingle_bits(width, 8 * len(bitmap))
        cumulative_hits[width] = np.r_[
            0, np.cumsum((bitmap[index >> 3] >> (index & 7)) & 1)
        ]
    for length in sorted(window_lengths):
        hits = cumulative_hits[rule.width(length)]
        num_shingles = rule.shingles(length)
        starts = np.flatnonzero(
            hits[num_shingles:] - hits[:-num_shingles] >= rule.needed(length)
        )
        starts = starts[words.owners[starts] == words.owners[starts + length - 1]]
        window_ends[starts] = starts + length
    starts = np.flatnonzero(window_ends)
    ends = np.maximum.accumulate(window_ends[starts])
    is_passage_start = starts >= np.r_[0, ends][:-1]
    passages = [[] for _ in texts]
    for start, end in zip(
        starts[is_passage_start], ends[np.roll(is_passage_start, -1)]
    ):
        text_index = words.owners[start]
        passage = _split_words(words.data[words.starts[start] : words.ends[end - 1]])
        passages[text_index].append((start - words.firsts[text_index], passage))
    return list(zip(np.diff(words.firsts).tolist(), passages))


def find_candidate_passages(
    text: Column | str, items: DataFrame, rule: WindowRule
) -> Column:
    """Return a struct of a text's ``n_words`` and its disjoint ``passages`` that may match a window.

    Each passage has its ``words`` and a zero-based word offset, ``start``. ``items`` must be a
    materialized DataFrame of benchmark items with non-empty ``words`` arrays.
    """
    total_words, window_lengths = aggregate(
        items,
        total="coalesce(sum(size(words)), 1)",
        lengths=f"collect_set(least(size(words), {rule.window_words}))",
    ).first()
    filter_bits = min(
        MAX_FILTER_BITS, 1 << (BITS_PER_SHINGLE * total_words).bit_length()
    )
    hash_items = partial(_item_filter_bits, rule=rule, filter_bits=filter_bits)
    item_bits = map_text_batches(array_join("words", " "), hash_items, "array<bigint>")
    set_bits = project(
        items.select(explode(item_bits).alias("bit")),
        lane="int(bit DIV 64)",
        mask="shiftleft(1L, int(bit % 64))",
    )
    lane_masks = aggregate(set_bits, ["lane"], mask="bit_or(mask)").toArrow()
    bitmap = np.zeros(filter_bits // 64, "<i8")
    bitmap[lane_masks["lane"].to_numpy()] = lane_masks["mask"].to_numpy()
    broadcast_bitmap = items.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))
    return map_text_batches(
        text,
        lambda texts: _prefilter_batch(
            texts, broadcast_bitmap.value, rule, window_lengths
        ),
        "struct<n_words: bigint, passages: array<struct<start: bigint, words: array<string>>>>",
    )


pickle_module_by_value(__name__)
