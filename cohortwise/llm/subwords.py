"""Featurize texts as bags of hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from cohortwise.llm.batches import decoded
from cohortwise.workspace import pickle_module_by_value

SHORTEST, LONGEST = 3, 6
BUCKET_BITS = 22
NUM_BUCKETS = 1 << BUCKET_BITS
CHARS_AT_ONCE = 1 << 16

# Word delimiters. Digits and symbols such as * and $ are excluded because they often replace letters.
_SEPARATORS = b' \t\n\v\f\r.,;:!?"()[]{}<>/|='
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_HASH_MULTIPLIER = np.uint32(0x9E37_79B1)


def hash_subwords(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of text indices and hash buckets for all n-grams of the lowercased words.

    Words are padded with a space on each side, so prefixes and suffixes get distinct n-grams.
    """
    cleaned = [decoded(text.translate(_TO_SPACES)).lower() for text in texts]
    joined = " ".join(["", *cleaned, " " * LONGEST])
    offsets = np.cumsum([0, *(len(text) + 1 for text in cleaned)])
    for start in range(0, offsets[-1], CHARS_AT_ONCE):
        size = min(CHARS_AT_ONCE, offsets[-1] - start)
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, start + size))
        )
        chars = np.frombuffer(
            joined[start : start + size + LONGEST].encode("utf-32-le"), "<u4"
        )
        in_word = chars != ord(" ")
        hashes = np.zeros(size, np.uint32)
        is_single_word = np.ones(size, bool)
        for length in range(1, LONGEST + 1):
            hashes = (
                hashes ^ (hashes >> 15) ^ chars[length - 1 :][:size]
            ) * _HASH_MULTIPLIER
            if length > 2:
                is_single_word &= in_word[length - 2 :][:size]
            if length >= SHORTEST:
                ngram_starts = np.flatnonzero(is_single_word)
                yield text_indices[ngram_starts], hashes[ngram_starts] >> (
                    32 - BUCKET_BITS
                )


def build_ngram_bags(texts: Sequence[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct n-gram buckets and their relative frequencies."""
    keys = [
        text_indices << BUCKET_BITS | buckets
        for text_indices, buckets in hash_subwords(texts)
    ]
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    splits = np.searchsorted(unique_keys, np.arange(1, len(texts)) << BUCKET_BITS)
    buckets = np.split((unique_keys % NUM_BUCKETS).astype(np.int32), splits)
    frequencies = [
        (n / max(n.sum(), 1)).astype(np.float32) for n in np.split(counts, splits)
    ]
    return list(zip(buckets, frequencies))


def mean_bucket_values(texts: Sequence[bytes], bucket_values: np.ndarray) -> np.ndarray:
    """Return the mean of ``bucket_values`` over each text's n-grams, or 0 if it has none."""
    sums = np.zeros(len(texts))
    counts = np.zeros(len(texts))
    for text_indices, buckets in hash_subwords(texts):
        sums += np.bincount(text_indices, bucket_values[buckets], len(texts))
        counts += np.diff(np.searchsorted(text_indices, np.arange(len(texts) + 1)))
    return sums / np.maximum(counts, 1)


pickle_module_by_value(__name__)
