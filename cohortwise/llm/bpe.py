"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce

from cohortwise.errors import DataLoadError, InvalidParameterError
from cohortwise.llm.batches import map_texts
from cohortwise.workspace import pickle_module_by_value

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
MAX_RANK_FILE_BYTES = 32 * 1024 * 1024
CHUNK_CHARS = 16_384

# The GPT-2 pre-tokenization pattern. BPE merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a SPLIT_PATTERN match ends regardless of what follows: before whitespace, and
# before punctuation that follows a digit or a Latin, kana, Han or Hangul letter.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[0-9A-Za-zぁ-んァ-ン一-龥가-힣])(?=[!-/:-@\[-`{-~、。，])"
)


def split_into_chunks(text: str, chunk_chars: int = CHUNK_CHARS) -> Iterator[str]:
    """Split text at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


@dataclass(frozen=True)
class _Codec:
    """BPE codec backed by two broadcast ``encodings``: with and without pre-tokenization."""

    encodings: Broadcast[tuple[tiktoken.Encoding, tiktoken.Encoding]]

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate(
            [np.array(self._ids(chunk), "<i4") for chunk in split_into_chunks(text)]
        )

    def _ids(self, chunk: str) -> list[int]:
        full_encoding, merge_only_encoding = self.encodings.value
        if len(chunk) <= 4 * CHUNK_CHARS:
            return full_encoding.encode_ordinary(chunk)
        # tiktoken's regex engine overflows its stack on very long runs of one character class.
        matches = regex.findall(SPLIT_PATTERN, chunk)
        return [
            token
            for match in matches
            for token in merge_only_encoding.encode_ordinary(match)
        ]

    def decode(self, ids: np.ndarray) -> bytes:
        chunks = (
            ids[start : start + CHUNK_CHARS]
            for start in range(0, len(ids), CHUNK_CHARS)
        )
        return b"".join(
            self.encodings.value[0].decode_bytes(chunk.tolist()) for chunk in chunks
        )


def read_ranks(rank_file: str | None = None) -> dict[bytes, int]:
    """Load a file with one base64 token and rank per line, by default from ``TOKENIZER_DIR``."""
    if not rank_file and not os.environ.get("TOKENIZER_DIR"):
        raise InvalidParameterError("Name a rank file, or its folder in TOKENIZER_DIR.")
    path = (
        Path(rank_file)
        if rank_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )
    try:
        if path.stat().st_size > MAX_RANK_FILE_BYTES:
            raise DataLoadError(f"{path} is too large to send to every executor.")
        lines = (line.split() for line in path.read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    except (OSError, ValueError) as error:
        raise DataLoadError(f"{path} is not a readable rank file: {error}") from error
    if any(bytes([value]) not in ranks for value in range(256)):
        raise DataLoadError(f"{path} lacks a rank for some single byte.")
    return ranks


class ByteBpe:
    """Tokenizer column functions for one vocabulary. Only the driver needs the rank file.

    Special tokens are not recognized and are encoded as ordinary text. Null or empty text yields
    no tokens. Chunking long text does not change its token ids.
    """

    def __init__(self, spark: SparkSession, rank_file: str | None = None):
        ranks = read_ranks(rank_file)
        encodings = (
            tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            for pattern in (SPLIT_PATTERN, r"(?s).+")
        )
        self._codec = _Codec(spark.sparkContext.broadcast(tuple(encodings)))

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of INT token ids."""
        codec = self._codec
        return map_texts(text, lambda value: codec.encode(value), "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to raw bytes, which may contain incomplete characters.

        A null array or id yields no bytes. An out-of-vocabulary id raises an error.
        """
        codec = self._codec

        @arrow_udf("binary")
        def decode_ids(batch: pa.Array) -> pa.Array:
            return pa.array(
                [codec.decode(row.values.to_numpy()) for row in batch], "binary"
            )

        return decode_ids(coalesce(array_compact(ids), array().cast("array<int>")))

    def encode_and_decode(self, text: Column | str, packed: bool = False) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` bytes, using one Python worker.

        If ``packed``, the ids are a single BINARY value of little-endian 32-bit integers, the
        layout that training data loaders memory-map.
        """
        codec = self._codec
        ids_type = "binary" if packed else "array<int>"

        def round_trip(value: str) -> tuple:
            ids = codec.encode(value)
            return ids.tobytes() if packed else ids, codec.decode(ids)

        return map_texts(text, round_trip, f"struct<ids: {ids_type}, decoded: binary>")


pickle_module_by_value(__name__)
