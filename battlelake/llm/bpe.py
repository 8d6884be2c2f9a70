"""Byte-level BPE encoding and decoding of whole texts, built up as a tree of joins.

Encoded pieces of text form a monoid.  A text is cut in halves until each leaf is short, leaves are
encoded on their own, and neighbours are joined by re-encoding only a window around their boundary.
The window grows outwards, doubling, until both of its ends lie where a visible character is followed
by white space.  The split pattern never matches across such a place and looks at most one character
ahead, so every token outside the window is the one that encoding the whole text gives.

Spark spreads the documents over tasks.  Ids travel as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Pieces that are encoded separately: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 16_384
FIRST_WINDOW = 64
_CUT = re.compile(r"\S(?=[ \t\n\r])")


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> bytes:
    """The rank file's content (about a megabyte, fixed by the vocabulary), to be broadcast to tasks."""
    with open(path, "rb") as file:
        return file.read()


class Codec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN, leaf_chars: int = LEAF_CHARS):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.leaf_chars = leaf_chars
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self.tokens = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.tokens[rank] = token
        self.widths = np.array([len(token) for token in self.tokens])

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self.leaf_chars:
            return np.array(self.encoding.encode_ordinary(text), dtype="<u4")
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        """The ids of ``left + right`` from the ids of both."""
        start, stop = _last_cut(left), _first_cut(right)
        window = self.encoding.encode_ordinary(left[start:] + right[:stop])
        keep = len(left_ids) - self._count(left_ids[::-1], len(left[start:].encode()))
        skip = self._count(right_ids, len(right[:stop].encode()))
        return np.concatenate([left_ids[:keep], np.array(window, dtype="<u4"), right_ids[skip:]])

    def _count(self, ids: np.ndarray, n_bytes: int) -> int:
        """How many of the first ids spell exactly ``n_bytes``."""
        return int(np.searchsorted(np.cumsum(self.widths[ids]), n_bytes)) + 1 if n_bytes else 0

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf_chars:
            return b"".join([self.tokens[i] for i in ids.tolist()])
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _last_cut(text: str) -> int:
    window = FIRST_WINDOW
    while True:
        start = max(0, len(text) - window)
        cuts = [m.end() for m in _CUT.finditer(text, start)]
        if cuts or not start:
            return cuts[-1] if cuts else 0
        window *= 2


def _first_cut(text: str) -> int:
    found = _CUT.search(text)
    return found.end() if found else len(text)


@lru_cache(maxsize=4)
def _codec(ranks: bytes, leaf_chars: int) -> Codec:
    return Codec(ranks, leaf_chars=leaf_chars)


def encode(spark: SparkSession, text: Column, rank_file: str | None = None, leaf_chars: int = LEAF_CHARS) -> Column:
    """Packed ids of each text (null: as an empty text), without special tokens."""
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file or default_rank_file()))

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(ranks.value, leaf_chars)
        for texts in batches:
            yield pd.Series([codec.encode(text).tobytes() for text in texts], dtype=object)

    return ids(F.coalesce(text, F.lit("")))


def decode(spark: SparkSession, ids: Column, rank_file: str | None = None) -> Column:
    """The bytes that packed ids spell (null: none)."""
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file or default_rank_file()))

    @F.pandas_udf("binary")
    def spelled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(ranks.value, LEAF_CHARS)
        for packed in batches:
            yield pd.Series([codec.decode(np.frombuffer(x, dtype="<u4")) for x in packed], dtype=object)

    return spelled(F.coalesce(ids, F.lit(b"")))
