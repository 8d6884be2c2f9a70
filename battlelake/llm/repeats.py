"""Remove long passages that an earlier document already has, found by recompression.

Words get 64-bit names.  In rounds, runs of one symbol become a single symbol, and pairs whose halves
fall on different sides of a coin become a new one, named by a hash of the two, so every task of every
job gives equal pairs equal names with no exchange.  Whether two neighbours pair up depends on them
alone.  Equal passages therefore get equal symbols everywhere but at their edges, and each window of
consecutive words has an *anchor*: the first symbol of the highest level that lies in it for certain,
whatever surrounds the window.  Equal windows have equal anchors.

Spark deals windows out by their anchor.  An anchor that only one document has settles all its windows
at once; where documents share one, the windows' own names decide which are equal.  The smallest
document of each group of equal windows keeps its words, the others lose theirs.

Each task first settles the copies within its own rows and passes on only the smallest document's, so a
passage that a third of all documents share stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 13
_WORDS_AT_ONCE = 400_000
_NAME_BYTES = 6  # of a window's name that travel; its anchor tells windows apart besides
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xC2B2AE3D27D4EB4F)

#: Document keys are a document's id and a hash of its text, which tells rows with a repeated id apart.
_DEALT = "part int, doc_ids binary, doc_keys binary, doc binary, anchor binary, start binary, count binary, names binary, settled binary"
_DEALT_SCHEMA = pa.schema([("part", pa.int32())] + [(c, pa.binary()) for c in "doc_ids doc_keys doc anchor start count names settled".split()])
_RANGES = "doc_id bigint, doc_key int, start bigint, stop bigint"
_RANGES_SCHEMA = pa.schema([("doc_id", pa.int64()), ("doc_key", pa.int32()), ("start", pa.int64()), ("stop", pa.int64())])


def mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """A new 64-bit name for each pair."""
    x = (a ^ (a >> np.uint64(32))) * _ODD + np.atleast_1d(b) * _ODD2
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def anchors(symbols: np.ndarray, owner: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The anchor of each window, given as its first and last position in ``symbols``.

    ``owner`` is the document of each symbol; symbols of different documents never combine.
    """
    anchor = np.zeros(len(first), dtype=np.uint64)
    alive, level = np.arange(len(first)), 0
    while len(alive):
        # runs: repeated symbols become one, whatever their number, so a run cut by the window's edge keeps its name
        starts = np.ones(len(symbols), dtype=bool)
        starts[1:] = (symbols[1:] != symbols[:-1]) | (owner[1:] != owner[:-1])
        place = np.cumsum(starts) - 1
        symbols, owner, first, last = symbols[starts], owner[starts], place[first], place[last]
        anchor[alive] = symbols[first]
        # pairs: a symbol on the left side of the coin joins a follower on the right side
        leads = (mix(symbols, np.uint64(level)) & np.uint64(1)).astype(bool)
        joins = np.zeros(len(symbols), dtype=bool)
        joins[:-1] = leads[:-1] & ~leads[1:] & (owner[1:] == owner[:-1])
        named = symbols.copy()
        at = np.nonzero(joins)[0]
        named[at] = mix(symbols[at], symbols[at + 1])
        keeps = np.ones(len(symbols), dtype=bool)
        keeps[at + 1] = False
        place = np.cumsum(keeps) - 1
        # a follower at the window's start, or a leader at its end, might pair up with what lies outside
        first, last = place[first] + ~leads[first], place[last] - leads[last]
        symbols, owner = named[keeps], owner[keeps]
        inside = first <= last
        alive, first, last, level = alive[inside], first[inside], last[inside], level + 1
    return anchor


def window_names(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit name of the ``size`` words from each start."""
    names = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        names = names * _ODD + words[k:k + len(names)]
    return mix(names[starts], np.uint64(size))


def _earlier_copy(names: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Whether a smaller id has an equal window, for each window."""
    order = np.lexsort((doc_ids, names))
    ordered = names[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    least = doc_ids[order][np.nonzero(new)[0]][np.cumsum(new) - 1] if len(order) else doc_ids
    later = np.zeros(len(order), dtype=bool)
    later[order] = doc_ids[order] > least
    return later


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new run of equal keys begins."""
    new = np.ones(len(keys[0]), dtype=bool)
    if len(new):
        new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.nonzero(new)[0]


def _deal(ids: np.ndarray, keys: np.ndarray, texts: list[list[bytes]], size: int, parts: int) -> Iterator[dict]:
    """Settle windows among some documents; deal the others out by anchor."""
    import xxhash

    digest, names = xxhash.xxh64_intdigest, {}
    flat = [word for text in texts for word in text]
    for word in set(flat):
        names[word] = digest(word)
    words = np.fromiter(map(names.__getitem__, flat), dtype=np.uint64, count=len(flat))
    lengths = np.array([len(t) for t in texts])
    offsets = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(texts)), lengths)
    starts = np.nonzero(np.arange(len(words)) + size <= (offsets + lengths)[owner])[0]
    doc, begin = owner[starts], starts - offsets[owner[starts]]
    anchor, name = anchors(words, owner, starts, starts + size - 1), window_names(words, starts, size)
    later = _earlier_copy(name, ids[doc])
    sent = np.nonzero(~later)[0]
    part = (anchor % np.uint64(parts)).astype(np.int64)
    settled = np.stack([doc[later], begin[later]], axis=1)
    settled_runs = _runs(settled[:, 0], settled[:, 1] - np.arange(len(settled)))
    lengths = np.diff(np.append(settled_runs, len(settled)))
    settled = np.column_stack([settled[settled_runs], lengths]).astype("<i4")
    yield {"part": int(mix(keys[:1].view(np.uint64), np.uint64(len(texts)))[0] % np.uint64(parts)), "doc_ids": ids.tobytes(), "doc_keys": keys.astype("<i4").tobytes(), "settled": settled.tobytes()}
    sent = sent[np.argsort(part[sent], kind="stable")]
    edges = np.append(_runs(part[sent]), len(sent)) if len(sent) else [0]
    for low, high in zip(edges[:-1], edges[1:]):
        own = sent[low:high]
        used, local = np.unique(doc[own], return_inverse=True)
        runs = _runs(doc[own], anchor[own], begin[own] - np.arange(len(own)))
        yield {"part": int(part[own[0]]), "doc_ids": ids[used].tobytes(), "doc_keys": keys[used].astype("<i4").tobytes(), "doc": local[runs].astype("<u2").tobytes(),
               "anchor": (anchor[own][runs] >> np.uint64(32)).astype("<u4").tobytes(), "start": begin[own][runs].astype("<u4").tobytes(),
               "count": np.diff(np.append(runs, len(own))).astype("<u4").tobytes(), "names": name[own].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_NAME_BYTES].tobytes()}


def _settle(rows: list[dict]) -> dict[str, np.ndarray]:
    """Find repeated windows among those that were dealt to one part."""
    found, dealt = [], []
    for row in rows:
        ids, keys = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["doc_keys"], "<i4")
        if row["settled"] is not None:
            known = np.frombuffer(row["settled"], "<i4").reshape(-1, 3)
            found.append((ids[known[:, 0]], keys[known[:, 0]], known[:, 1], known[:, 1] + known[:, 2]))
        else:
            doc = np.frombuffer(row["doc"], "<u2")
            names = np.zeros((len(row["names"]) // _NAME_BYTES, 8), np.uint8)
            names[:, :_NAME_BYTES] = np.frombuffer(row["names"], np.uint8).reshape(-1, _NAME_BYTES)
            anchor, start, count = (np.frombuffer(row[c], "<u4") for c in ("anchor", "start", "count"))
            # windows of one kind have the same anchor, so its lower bits complete their shortened names
            names = names.view("<u8")[:, 0] | (np.repeat(anchor, count).astype(np.uint64) << np.uint64(8 * _NAME_BYTES))
            dealt.append((ids[doc], keys[doc], anchor, start, count, names))
    if dealt:
        ids, keys, anchor, start, count, names = (np.concatenate(column) for column in zip(*dealt))
        # anchors that one document alone has need no look at their windows
        _, group = np.unique(anchor, return_inverse=True)
        low, high = np.full(group.max() + 1, np.iinfo(np.int64).max), np.full(group.max() + 1, np.iinfo(np.int64).min)
        np.minimum.at(low, group, ids), np.maximum.at(high, group, ids)
        shared = (low < high)[group]
        names, owner = names[np.repeat(shared, count)], np.repeat(np.nonzero(shared)[0], count[shared])
        begin = start[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count[shared]) - count[shared], count[shared])
        later = _earlier_copy(names, ids[owner])
        owner, begin = owner[later], begin[later].astype(np.int64)
        runs = _runs(owner, begin - np.arange(len(begin))) if len(owner) else np.empty(0, int)
        found.append((ids[owner[runs]], keys[owner[runs]], begin[runs], begin[runs] + np.diff(np.append(runs, len(owner)))))
    return dict(zip(("doc_id", "doc_key", "start", "stop"), (np.concatenate(c) for c in zip(*found)))) if found else {}


def repeated_windows(docs: DataFrame, size: int = WINDOW, parts: int | None = None) -> DataFrame:
    """(doc_id, doc_key, start, stop): ranges of first words of windows that a smaller id also has.

    ``docs`` has ``doc_id``, ``doc_key`` and ``text`` (binary).  ``parts`` is the number of groups that
    windows are dealt to, as many as the session's shuffle partitions unless given.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(k).to_numpy(zero_copy_only=False).astype("<i8") for k in (0, 1))
            texts, low, words = [], 0, 0
            for row, text in enumerate(batch.column(2)):
                texts.append(text.as_py().split())
                words += len(texts[-1])
                if words > _WORDS_AT_ONCE or len(texts) == 60_000 or row == len(ids) - 1:
                    rows = list(_deal(ids[low:row + 1], keys[low:row + 1], texts, size, parts))
                    yield pa.RecordBatch.from_pylist(rows, schema=_DEALT_SCHEMA)
                    texts, low, words = [], row + 1, 0

    def settle(table: pa.Table) -> pa.Table:
        found = _settle(table.to_pylist()) or dict.fromkeys(("doc_id", "doc_key", "start", "stop"), [])
        return pa.table(found, schema=_RANGES_SCHEMA)

    dealt = docs.where("doc_id is not null and text is not null").select("doc_id", "doc_key", "text").mapInArrow(deal, _DEALT)
    return dealt.groupBy("part").applyInArrow(settle, _RANGES)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW, parts: int | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by one space.

    A word goes if any window of ``size`` words over it also starts in a document with a smaller id.
    Windows are those of the original texts.  Words are runs without ASCII white space.  Null texts have
    no words; documents without an id lose nothing and take nothing from others; rows that share an id
    don't count as earlier than one another.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text")).withColumn("doc_key", F.hash("text"))
    ranges = repeated_windows(docs, size, parts).groupBy("doc_id", "doc_key").agg(
        F.collect_list(F.struct("start", "stop")).alias("ranges"))  # no more than the document's own words
    ranges = ranges.select("doc_id", "doc_key", F.col("ranges.start").alias("starts"), F.col("ranges.stop").alias("stops"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"doc_id": batch.column(0).to_pylist(), "n_words": [], "n_removed": [], "kept_text": []}
            for text, starts, stops in zip(*batch.columns[1:]):
                words = text.as_py().split()
                gone = np.zeros(len(words) + size + 1, dtype=np.int64)
                if starts.is_valid:
                    np.add.at(gone, starts.values.to_numpy(), 1)
                    np.add.at(gone, stops.values.to_numpy() + size - 1, -1)
                kept = np.cumsum(gone)[:len(words)] == 0
                rows["n_words"].append(len(words))
                rows["n_removed"].append(int(len(words) - kept.sum()))
                rows["kept_text"].append(b" ".join([word for word, keep in zip(words, kept.tolist()) if keep]))
            yield pa.RecordBatch.from_pydict(rows, schema=_KEPT_SCHEMA)

    joined = docs.join(ranges, ["doc_id", "doc_key"], "left").select("doc_id", "text", "starts", "stops")
    return joined.mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_text binary").withColumn("kept_text", F.col("kept_text").cast("string"))


_KEPT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.binary())])
