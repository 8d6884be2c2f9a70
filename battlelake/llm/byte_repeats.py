"""Remove every stretch of bytes that an earlier document already has, by merging Burrows-Wheeler transforms.

A window is ``size`` consecutive bytes of one document.  Every window has an anchor, the smallest hash of the
short strings in it, so equal windows have equal anchors.  Neighbouring windows mostly share theirs, and such a
run of windows travels as one snippet of text to the group of its anchor.  Equal windows thus meet in one group,
and no task holds more than a group, whose number follows from the size of the corpus.

In a group, the snippets of all blocks of documents are merged.  The interleave of their suffixes starts in any
order.  Each round steps all suffixes two bytes to the left and sorts them, stably, by these bytes, which are the
column of the merged transform at this depth.  After ``k`` rounds suffixes are in the order of their first ``2k``
bytes, without ever comparing two of them, and an interval of equal ones ends where a round first told
neighbours apart.  Intervals that only one document has leave early.  Those that remain at the depth of a window
are the repeated windows; in each, the smallest document keeps its bytes.

Equal snippets collapse within each block of documents before they travel, so a passage that a third of all
documents share costs one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8_000_000
GROUP_BYTES = 8_000_000
#: Bytes in the strings whose hashes make anchors.
ANCHOR = 16
#: Bytes hashed at a time, few enough to stay in a processor's cache.
_STRETCH = 1 << 16
_ODD, _ODD2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_SNIPPETS = "part bigint, doc_ids binary, doc_keys binary, places binary, anchor binary, text binary, settled binary"
_SNIPPETS_SCHEMA = pa.schema([("part", pa.int64())] + [(c, pa.binary()) for c in "doc_ids doc_keys places anchor text settled".split()])
_CODEC = pa.Codec("zstd", compression_level=6)
_NUMBERS_CODEC = pa.Codec("zstd", compression_level=3)  # smaller than higher levels on differences
_RANGES = "doc_id bigint, doc_key int, start int, stop int"
_RANGES_SCHEMA = pa.schema([("doc_id", pa.int64()), ("doc_key", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())])
_KEPT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
_KEPT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def anchors(text: np.ndarray, size: int) -> np.ndarray:
    """The anchor of the window at each position."""
    found = np.empty(len(text) - size + 1, dtype=np.uint64)
    for at in range(0, len(found), _STRETCH):
        found[at:at + _STRETCH] = _anchors(text[at:at + _STRETCH + size - 1], size)
    return found


def _anchors(text: np.ndarray, size: int) -> np.ndarray:
    """The same for a short stretch, by doubling the length that hashes and minima cover."""
    short, span = min(ANCHOR, size), 1
    found = (text.astype(np.uint64) + np.uint64(1)) * _ODD
    while span < short:
        step = min(span, short - span)
        ahead = found[step:]
        found = found[:-step] * _ODD2 + (ahead ^ (ahead >> np.uint64(29))) * _ODD
        span += step
    found ^= found >> np.uint64(32)
    width, span = size - short + 1, 1
    while span < width:
        step = min(span, width - span)
        found = np.minimum(found[:-step], found[step:])
        span += step
    return found


def _edges(*keys: np.ndarray) -> np.ndarray:
    """Whether each item differs from the one before it."""
    new = np.ones(len(keys[0]), dtype=bool)
    if len(new):
        new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return new


def repeated_intervals(text: np.ndarray, starts: np.ndarray, low: np.ndarray, high: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows (by position) in intervals of several documents, with the smallest document of their interval.

    Snippet ``i`` begins at ``starts[i]`` and ends with a spare byte; ``low`` and ``high`` are its smallest and
    largest document.
    """
    lengths = np.diff(np.append(starts, len(text)))
    snippet = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)
    # how far each position can step to the left within its snippet, two bytes at most
    room = np.full(len(text), 2, dtype=np.int8)
    room[starts + 1], room[starts] = 1, 0  # a snippet has a window, so this is its own second byte
    double = (text[:-1].astype(np.uint16) << np.uint16(8)) | text[1:]
    rows, interval = np.arange(len(text), dtype=np.int32), np.zeros(len(text), dtype=np.int32)
    for depth in range(2 - size % 2, size + 1, 2):
        step = min(depth, 2)
        further = room[rows] >= step
        rows, interval = rows[further] - step, interval[further]
        symbol = (double if step == 2 else text)[rows]
        order = np.argsort(symbol, kind="stable")
        rows, interval, symbol = rows[order], interval[order], symbol[order]
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (symbol[1:] != symbol[:-1]) | (interval[1:] != interval[:-1])
        if depth % 6 in (3, 4) or depth == size:
            firsts = np.nonzero(new)[0]
            if not len(firsts):
                break
            least = np.minimum.reduceat(low[snippet[rows]], firsts)
            shared = least < np.maximum.reduceat(high[snippet[rows]], firsts)
            place = np.cumsum(new) - 1
            stays = shared[place]
            rows, interval = rows[stays], place[stays].astype(np.int32)
            if depth == size:
                return rows, least[interval]
        else:
            interval = np.cumsum(new, dtype=np.int32)
    return np.empty(0, np.int32), np.empty(0, np.int64)


def _squeeze(data: bytes) -> bytes:
    return _CODEC.compress(data, asbytes=True)


def _restore(data: pa.Scalar | bytes, size: int) -> bytes:
    return _CODEC.decompress(data if isinstance(data, bytes) else data.as_buffer(), decompressed_size=size, asbytes=True)


def _pack(numbers: np.ndarray) -> bytes:
    """Rows of slowly changing integers, as the compressed bytes of their differences, all lowest bytes first."""
    steps = np.diff(numbers.astype("<i4"), axis=1, prepend=np.int32(0)).astype("<i4")
    return _NUMBERS_CODEC.compress(np.moveaxis(steps.view(np.uint8).reshape(*steps.shape, 4), 2, 0).tobytes(), asbytes=True)


def _unpack(packed: bytes, count: int) -> np.ndarray:
    steps = np.frombuffer(_restore(packed, 12 * count), np.uint8)
    return np.cumsum(np.ascontiguousarray(np.moveaxis(steps.reshape(4, 3, count), 0, 2)).view("<i4")[..., 0], axis=1, dtype="<i4")


def _pack_ids(ids: np.ndarray) -> bytes:
    """Document ids, mostly rising, as the compressed bytes of their differences, all lowest bytes first."""
    return _squeeze(np.diff(ids, prepend=np.int64(0)).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack_ids(packed: bytes, count: int) -> np.ndarray:
    steps = np.frombuffer(_restore(packed, 8 * count), np.uint8).reshape(8, count)
    return np.cumsum(np.ascontiguousarray(steps.T).view("<i8")[:, 0], dtype="<i8")


def _snippets(ids: np.ndarray, keys: np.ndarray, pieces: list[tuple[int, int, bytes]], size: int, parts: int) -> Iterator[dict]:
    """The snippets of some pieces of text (document, offset in it, bytes), as one row per group."""
    pieces.sort(key=lambda piece: (ids[piece[0]], piece[:2]))
    joined = b"".join(piece for _, _, piece in pieces)
    lengths = np.array([len(piece) for _, _, piece in pieces])
    begins = np.cumsum(lengths) - lengths
    anchor = anchors(np.frombuffer(joined, np.uint8), size)
    whose = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
    fits = whose[:len(anchor)] == whose[size - 1:]
    new = _edges(anchor, whose[:len(anchor)], fits)
    new &= fits
    at = np.nonzero(new)[0]
    count = np.add.reduceat(fits, at, dtype=np.int64)
    anchor, whose = anchor[at], whose[at]
    doc, start = np.array([piece[0] for piece in pieces])[whose], at - begins[whose] + np.array([piece[1] for piece in pieces])[whose]

    # copies of a snippet that a smaller document of this block has are settled here
    settled = np.zeros(len(at), dtype=bool)
    _, kind, copies = np.unique(anchor, return_inverse=True, return_counts=True)
    again = np.nonzero(copies[kind] > 1)[0]
    holder: dict[bytes, int] = {}
    owners = ids[doc[again]].tolist()
    settled[again] = [holder.setdefault(joined[low:high], owner) < owner
                      for low, high, owner in zip(at[again].tolist(), (at + count + size - 1)[again].tolist(), owners)]
    part = (anchor % np.uint64(parts)).astype(np.int64)
    known = np.column_stack([doc[settled], start[settled], (start + count)[settled]]).astype("<i4")
    yield {"part": int(part[0]) if len(part) else 0, "doc_ids": _pack_ids(ids), "doc_keys": keys.tobytes(), "settled": known.tobytes()}
    sent = np.nonzero(~settled)[0]
    sent = sent[np.argsort(part[sent], kind="stable")]
    edges = np.append(np.nonzero(_edges(part[sent]))[0], len(sent))
    for low, high in zip(edges[:-1], edges[1:]):
        own = sent[low:high]
        used, local = np.unique(doc[own], return_inverse=True)
        text = b"".join([joined[a:b] for a, b in zip(at[own].tolist(), (at + count + size - 1)[own].tolist())])
        yield {"part": int(part[own[0]]), "doc_ids": _pack_ids(ids[used]), "doc_keys": keys[used].tobytes(), "text": _squeeze(text),
               "places": _pack(np.stack([local, start[own], count[own] + size - 1])),
               # a smallest hash has high bits near zero, so middle ones tell anchors apart
               "anchor": (anchor[own] >> np.uint64(20)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()}


def _settle(rows: list[dict], size: int) -> tuple[np.ndarray, ...]:
    """(doc_id, doc_key, start, stop) of the windows in one group that a smaller document has too."""
    found, taken, snippets = [], [], []
    for row in rows:
        keys = np.frombuffer(row["doc_keys"], "<i4")
        ids = _unpack_ids(row["doc_ids"], len(keys))
        if row["settled"] is not None:
            known = np.frombuffer(row["settled"], "<i4").reshape(-1, 3)
            found.append((ids[known[:, 0]], keys[known[:, 0]], known[:, 1], known[:, 2]))
            continue
        anchor = np.zeros((len(row["anchor"]) // 3, 4), np.uint8)
        anchor[:, :3] = np.frombuffer(row["anchor"], np.uint8).reshape(-1, 3)
        anchor = anchor.view("<u4")[:, 0]  # those that agree in these bits only are held against each other in vain
        doc, start, length = _unpack(row["places"], len(anchor))
        taken.append((ids[doc], keys[doc], start, length, anchor))
        snippets.append((row["text"], int(length.sum())))
    if taken:
        ids, keys, start, length, anchor = (np.concatenate(column) for column in zip(*taken))
        joined = b"".join(_restore(text, total) for text, total in snippets)
        begin = np.cumsum(length, dtype=np.int64) - length
        order = np.argsort(anchor, kind="stable")
        firsts = np.nonzero(_edges(anchor[order]))[0]
        shared = np.minimum.reduceat(ids[order], firsts) < np.maximum.reduceat(ids[order], firsts)
        own = order[np.repeat(shared, np.diff(np.append(firsts, len(order))))]  # still in the order of anchors

        numbers: dict[bytes, int] = {}
        kind = np.array([numbers.setdefault(joined[a:b], len(numbers)) for a, b in zip(begin[own].tolist(), (begin + length)[own].tolist())], dtype=np.int64)
        low, high = np.full(len(numbers), np.iinfo(np.int64).max), np.full(len(numbers), np.iinfo(np.int64).min)
        np.minimum.at(low, kind, ids[own]), np.maximum.at(high, kind, ids[own])
        copy = ids[own] > low[kind]
        found.append((ids[own][copy], keys[own][copy], start[own][copy], (start + length)[own][copy] - size + 1))

        # where an anchor has only one snippet all is said; the windows of different snippets must be compared
        new_anchor = np.nonzero(_edges(anchor[own]))[0]
        if len(new_anchor):
            mixed = np.minimum.reduceat(kind, new_anchor) < np.maximum.reduceat(kind, new_anchor)
            mixed = np.repeat(mixed, np.diff(np.append(new_anchor, len(own))))
            texts, least = list(numbers), low
            merged = np.unique(kind[mixed])
            text = np.frombuffer(b"".join([texts[k] + b"\0" for k in merged.tolist()]), np.uint8)
            sizes = np.array([len(texts[k]) + 1 for k in merged.tolist()], dtype=np.int64)
            starts = np.cumsum(sizes) - sizes
            if len(merged):
                window, smallest = repeated_intervals(text, starts, low[merged], high[merged], size)
                earlier = np.full(len(text), np.iinfo(np.int64).max)
                earlier[window] = smallest
                # the first documents of each snippet may still lose windows to other snippets
                place = np.full(len(numbers), -1)
                place[merged] = np.arange(len(merged))
                mine = own[mixed & ~copy]
                at = place[kind[mixed & ~copy]]
                count = sizes[at] - size
                item = np.repeat(np.arange(len(mine)), count)
                offset = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
                later = earlier[starts[at][item] + offset] < least[merged][at][item]
                item, offset = item[later], offset[later]
                runs = np.nonzero(_edges(item, offset - np.arange(len(offset))))[0]
                begins, whose = start[mine[item[runs]]] + offset[runs], mine[item[runs]]
                found.append((ids[whose], keys[whose], begins, begins + np.diff(np.append(runs, len(item)))))
    return tuple(np.concatenate(column) for column in zip(*found))


def repeated_windows(docs: DataFrame, size: int, parts: int) -> DataFrame:
    """(doc_id, doc_key, start, stop): ranges of windows that a smaller id also has; ``docs`` has doc_id, doc_key and text (binary)."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            rows = list(_snippets(np.array(ids, "<i8"), np.array(keys, "<i4"), pieces, size, parts))
            return pa.RecordBatch.from_pylist(rows, schema=_SNIPPETS_SCHEMA)

        ids, keys, pieces, held = [], [], [], 0
        for batch in batches:
            for doc_id, doc_key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                text = text.as_py()
                ids.append(doc_id)
                keys.append(doc_key)
                for offset in range(0, len(text) - size + 1, BLOCK_BYTES):  # pieces overlap, so no window is cut
                    pieces.append((len(ids) - 1, offset, text[offset:offset + BLOCK_BYTES + size - 1]))
                    held += len(pieces[-1][2])
                    if held >= BLOCK_BYTES:
                        yield flush()
                        ids, keys, pieces, held = [doc_id], [doc_key], [], 0
        if pieces:
            yield flush()

    def settle(table: pa.Table) -> pa.Table:
        return pa.table(dict(zip(_RANGES_SCHEMA.names, _settle(table.to_pylist(), size))), schema=_RANGES_SCHEMA)

    return docs.where("doc_id is not null").select("doc_id", "doc_key", "text").mapInArrow(deal, _SNIPPETS).groupBy("part").applyInArrow(settle, _RANGES)


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 50) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left.

    A byte goes if any window over it also starts in a document with a smaller id; windows are those of the
    original UTF-8 texts.  ``n_spans`` counts the stretches cut out.  Null texts are empty.  Documents without an
    id lose nothing and take nothing from others; rows that share an id aren't earlier than one another.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text")).withColumn("doc_key", F.hash("text"))
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    ranges = repeated_windows(docs, size, total // GROUP_BYTES + 1).groupBy("doc_id", "doc_key").agg(
        F.collect_list(F.shiftleft(F.col("start").cast("bigint"), 32) + F.col("stop")).alias("ranges"))  # no more than the document's own windows

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"doc_id": batch.column(0).to_pylist(), "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            for size_before, text, ranges in zip(*batch.columns[1:]):
                text, spans, removed = _restore(text, size_before.as_py()), 0, 0
                if ranges.is_valid:
                    ranges = ranges.values.to_numpy()
                    gone = np.zeros(len(text) + 1, dtype=np.int32)
                    np.add.at(gone, ranges >> 32, 1)
                    np.add.at(gone, (ranges & 0xFFFFFFFF) + size - 1, -1)
                    gone = np.cumsum(gone[:-1]) > 0
                    spans, removed = int((gone & _edges(gone)).sum()), int(gone.sum())
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows["n_bytes"].append(len(text))
                rows["n_removed"].append(removed)
                rows["n_spans"].append(spans)
                rows["kept"].append(kept if removed else text)
            yield pa.RecordBatch.from_pydict(rows, schema=_KEPT_SCHEMA)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() for text in batch.column(2)]
            packed = [pa.array([len(text) for text in texts], pa.int64()), pa.array([_squeeze(text) for text in texts], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *packed], names=["doc_id", "doc_key", "n_bytes", "text"])

    texts = docs.select("doc_id", "doc_key", "text").mapInArrow(pack, "doc_id bigint, doc_key int, n_bytes bigint, text binary")
    return texts.join(ranges, ["doc_id", "doc_key"], "left").select("doc_id", "n_bytes", "text", "ranges").mapInArrow(cut, _KEPT)
