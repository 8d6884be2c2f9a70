"""Find benchmark passages in documents, small edits included.

By the q-gram lemma, a passage of ``n`` characters that appears with at most ``e`` edits still shares
``n - q + 1 - q * e`` of its q-grams with the document, and all on diagonals (document position less
passage position) that lie within ``e`` of each other.  Shared q-grams are therefore counted in
overlapping bands of diagonals; bands that reach the bound name a region, which a banded alignment
verifies.  Nothing within the edit budget is lost and nothing beyond it is kept.

Items are searched whole and as short overlapping passages, so a quote of part of an item is found too.

The benchmark is the stated query set: it goes to tasks in blocks of bounded size, each block against
all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Q = 12
EDIT_RATE = 0.05
PASSAGE = 512  # longer items are searched as overlapping passages of this many bytes
QUOTE = 128  # and so are all items longer than this; a quote of one and a half times as much holds one whole
BLOCK_BYTES = 4_000_000
_STEP = 1 << 20
_TABLE_BITS = 22
_MIX = np.uint64(0x9E3779B97F4A7C15)

MATCH = "doc_id bigint, item_id bigint, passage int, edits int, start_byte bigint, matched string"


def normalise(text: bytes | None) -> bytes:
    """A-Z lower-cased, white space collapsed to single spaces."""
    return b" ".join((text or b"").lower().split())


def qgrams(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the q-gram at every position."""
    count = len(text) - Q + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    words = np.empty(len(text) - 7, np.uint64)
    for shift in range(8):
        part = np.frombuffer(text, np.uint8, offset=shift)
        words[shift::8] = part[:len(part) // 8 * 8].view("<u8")
    return (words[:count] * _MIX) ^ (words[Q - 8:Q - 8 + count] + (words[:count] >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)


class PassageIndex:
    """The q-grams of a block of benchmark items."""

    def __init__(self, items: Iterable[tuple[int, bytes]], edit_rate: float = EDIT_RATE):
        self.items, self.parts, self.texts = [], [], []
        for item, raw in items:
            text = normalise(raw)
            starts = range(0, max(1, len(text) - PASSAGE // 2), PASSAGE // 2) if len(text) > PASSAGE else [0]
            spans = [(start, start + PASSAGE) for start in starts]
            if len(text) > QUOTE:
                spans += [(start, start + QUOTE) for start in [*range(0, len(text) - QUOTE, QUOTE // 2), len(text) - QUOTE]]
            for part, (start, end) in enumerate(spans):
                if text:
                    self.items.append(item), self.parts.append(part), self.texts.append(text[start:end])
        sizes = np.array([len(t) for t in self.texts], dtype=np.int64)
        # the budget never exceeds what the lemma can still guarantee one shared q-gram for
        self.edits = np.maximum(0, np.minimum((sizes * edit_rate).astype(np.int64), (sizes - Q) // Q))
        self.needed = np.maximum(1, sizes - Q + 1 - Q * self.edits)
        self.short = [k for k, size in enumerate(sizes) if size < Q]
        grams = [qgrams(np.frombuffer(t, np.uint8)) for t in self.texts]
        keys = np.concatenate(grams or [np.empty(0, np.uint64)])
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams] or [np.empty(0, np.int64)])
        order = np.argsort(keys, kind="stable")
        self.keys, first = np.unique(keys[order], return_index=True)
        self.first = np.append(first, len(keys))
        self.owner, self.place = owner[order], place[order]
        self.seen = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.seen[self._slot(self.keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def _shared(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``text`` whose q-gram is indexed, and the q-grams' numbers."""
        places, numbers = [], []
        for start in range(0, max(1, len(text) - Q + 1), _STEP):
            grams = qgrams(text[start:start + _STEP + Q - 1])
            at = np.nonzero(self.seen[self._slot(grams)])[0]
            number = np.searchsorted(self.keys, grams[at])
            same = self.keys[np.minimum(number, len(self.keys) - 1)] == grams[at]
            places.append(at[same] + start), numbers.append(number[same])
        return np.concatenate(places), np.concatenate(numbers)

    def search(self, text: bytes) -> Iterator[tuple[int, int, int, int]]:
        """(passage, edits, start, end) of each passage found; ``text`` may join texts by newlines."""
        for passage in self.short:
            start = text.find(self.texts[passage])
            while start >= 0:
                yield passage, 0, start, start + len(self.texts[passage])
                start = text.find(self.texts[passage], start + 1)
        if not len(self.keys):
            return
        places, numbers = self._shared(np.frombuffer(text, np.uint8))
        times = self.first[numbers + 1] - self.first[numbers]
        entry = np.repeat(self.first[numbers], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        passage, diagonal = self.owner[entry], np.repeat(places, times) - self.place[entry]
        width = np.maximum(1, self.edits[passage])
        # each band is two widths wide and overlaps the next by one
        band = np.concatenate([diagonal // width, diagonal // width - 1])
        keys, counts = np.unique(np.stack([np.tile(passage, 2), band]), axis=1, return_counts=True)
        passed = counts >= self.needed[keys[0]]
        found = set()
        for passage, band in keys[:, passed].T.tolist():
            width = max(1, int(self.edits[passage]))
            match = self._verify(text, passage, band * width, (band + 2) * width)
            if match and (passage, match[2]) not in found:
                found.add((passage, match[2]))
                yield passage, *match

    def _verify(self, text: bytes, passage: int, low: int, high: int) -> tuple[int, int, int] | None:
        """The best alignment of a passage that starts between ``low`` and ``high``: (edits, start, end)."""
        wanted, budget = self.texts[passage], int(self.edits[passage])
        exact = text.find(wanted, max(0, low - budget), high + len(wanted) + budget)
        if exact >= 0:
            return 0, exact, exact + len(wanted)
        # an alignment stays within one of the joined texts; only one has room for the passage here
        at = max(0, low - budget)
        for part in text[at:high + budget + len(wanted)].split(b"\n"):
            if len(part) >= len(wanted) - budget:
                edits, start, end = banded_alignment(wanted, part, low - budget - at, high + budget - at)
                if edits <= budget:
                    return edits, at + start, at + end
            at += len(part) + 1
        return None


def banded_alignment(wanted: bytes, text: bytes, low: int, high: int) -> tuple[int, int, int]:
    """(edits, start, end): the fewest edits that turn ``wanted`` into a part of ``text`` while staying on the diagonals from low to high."""
    lanes = np.arange(low, high + 1)
    padded = np.frombuffer(text[max(0, low):max(0, high + len(wanted))], np.uint8)
    far = len(wanted) + len(lanes)
    cost = np.where((lanes >= 0) & (lanes <= len(text)), 0, far)
    start, order = lanes, np.arange(len(lanes))
    for row, letter in enumerate(wanted):
        at = lanes + row  # the text position that a diagonal step reads
        inside = (at >= 0) & (at < len(text))
        read = padded[np.clip(at - max(0, low), 0, len(padded) - 1)] if len(padded) else np.zeros(len(lanes), np.uint8)
        step = np.where(inside, cost + (read != letter), far)
        missing = np.append(cost[1:] + 1 < step[:-1], False)  # a letter of the passage is missing from the text
        step[missing], start = cost[1:][missing[:-1]] + 1, np.where(missing, np.append(start[1:], 0), start)
        least = np.minimum.accumulate(step - lanes)  # letters that the text has besides
        start = start[np.maximum.accumulate(np.where(step - lanes == least, order, 0))]
        cost = least + lanes
    best = int(np.argmin(cost))
    return int(cost[best]), int(start[best]), int(lanes[best]) + len(wanted)


def blocks(benchmark: DataFrame, item_col: str, text_col: str, limit: int) -> Iterator[list[tuple[int, bytes]]]:
    """The benchmark in blocks of at most ``limit`` bytes of text (or one item)."""
    block, size = [], 0
    for item, text in benchmark.select(item_col, F.col(text_col).cast("binary")).distinct().toLocalIterator():
        if block and size + len(text or b"") > limit:
            yield block
            block, size = [], 0
        block.append((item, bytes(text or b"")))
        size += len(text or b"")
    yield block


def search_texts(index: PassageIndex, texts: Iterable[bytes | None]) -> Iterator[tuple[int, int, int, int, bytes]]:
    """(row, passage, edits, start, text found) of each match; texts are joined into buffers of a bounded size."""
    texts = list(texts)
    buffer, first, size = [], 0, 0
    for row, text in enumerate(texts):
        buffer.append(normalise(text))
        size += len(buffer[-1]) + 1
        if size >= _STEP or row == len(texts) - 1:
            starts = np.cumsum([0] + [len(t) + 1 for t in buffer])
            joined = b"\n".join(buffer)
            for passage, edits, start, end in index.search(joined):
                owner = int(np.searchsorted(starts, start, side="right")) - 1
                yield first + owner, passage, edits, int(start - starts[owner]), joined[start:end]
            buffer, first, size = [], row + 1, 0


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               edit_rate: float = EDIT_RATE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per occurrence of a benchmark passage in a document.

    ``edits`` is the number of bytes changed, ``matched`` the document's text there, as normalised.
    ``benchmark`` has ``item_id`` and ``text``.  Documents without benchmark text give no row, nor do null
    or empty texts and items.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text")).where("text is not null")
    found = None
    for block in blocks(benchmark, "item_id", "text", block_bytes):
        items = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(items.value, edit_rate)
            for batch in batches:
                ids = batch.column(0).to_pylist()
                yield pa.RecordBatch.from_pylist([
                    {"doc_id": ids[row], "item_id": index.items[passage], "passage": index.parts[passage], "edits": edits,
                     "start_byte": start, "matched": matched.decode("utf-8", "replace")}
                    for row, passage, edits, start, matched in search_texts(index, (t.as_py() for t in batch.column(1)))], schema=_SCHEMA)

        part = texts.mapInArrow(search, MATCH)
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", edit_rate: float = EDIT_RATE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage, in one pass without a shuffle."""
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    for block in blocks(benchmark, "item_id", "text", block_bytes):
        docs = docs.where(_clean(docs.sparkSession.sparkContext.broadcast(block), edit_rate)(text))
    return docs


def _clean(items: Broadcast, edit_rate: float) -> Callable[[Column], Column]:
    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = PassageIndex(items.value, edit_rate)
        for texts in batches:
            flags = np.ones(len(texts), dtype=bool)
            flags[[row for row, *_ in search_texts(index, texts)]] = False
            yield pd.Series(flags)

    return clean


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("passage", pa.int32()), ("edits", pa.int32()),
                     ("start_byte", pa.int64()), ("matched", pa.string())])
