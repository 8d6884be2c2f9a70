"""Removing repeated bytes, against a plain search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from battlelake.llm import byte_repeats


def kept_plainly(docs: list, size: int) -> list:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first: dict[bytes, int] = {}
    for doc_id, text in texts:
        for at in range(len(text) - size + 1 if doc_id is not None else 0):
            first[text[at:at + size]] = min(doc_id, first.get(text[at:at + size], doc_id))
    rows = []
    for doc_id, text in texts:
        gone = [False] * len(text)
        for at in range(len(text) - size + 1 if doc_id is not None else 0):
            if first[text[at:at + size]] < doc_id:
                gone[at:at + size] = [True] * size
        spans = sum(now and not before for before, now in zip([False, *gone], gone))
        rows.append((doc_id, len(text), sum(gone), spans, bytes(byte for byte, g in zip(text, gone) if not g)))
    return sorted(rows, key=str)


@pytest.mark.parametrize("size, block, group", [(50, 4_000_000, 8_000_000), (50, 900, 700), (9, 300, 500), (16, 300, 10**6), (33, 2_000, 2_000)])
def test_removes_what_a_plain_search_removes(spark, monkeypatch, size, block, group):
    pick = random.Random(size + block)
    passages = ["".join(pick.choice("aabc äß日") for _ in range(pick.randrange(5, 150))) for _ in range(12)]
    docs = [(pick.randrange(40) - 5, "".join(pick.choice([*passages, "x" * pick.randrange(120), "ab" * pick.randrange(60)]) for _ in range(pick.randrange(7)))) for _ in range(60)]
    docs += [(None, passages[0]), (None, None), (3, None), (4, ""), docs[0], docs[0], (99, "".join(passages) * 4)]
    monkeypatch.setattr(byte_repeats, "GROUP_BYTES", group)
    monkeypatch.setattr(byte_repeats, "BLOCK_BYTES", block)
    found = set()
    for number, size_of_block in enumerate((block, 5 * block)):
        keys = np.arange(len(docs), dtype="<i4")
        ids = np.array([doc_id if doc_id is not None else 10**6 + n for n, (doc_id, _) in enumerate(docs)], dtype="<i8")
        pieces = [(n, at, text.encode()[at:at + size_of_block + size - 1]) for n, (_, text) in enumerate(docs) for at in range(0, len((text or "").encode()) - size + 1, size_of_block)]
        rows = [{**dict.fromkeys(byte_repeats._SNIPPETS_SCHEMA.names), **row} for half in (pieces[::2], pieces[1::2]) for row in byte_repeats._snippets(ids, keys, half, size, 3)]
        cut = {(int(key), at) for part in range(3) if (own := [row for row in rows if row["part"] == part])
               for _, key, start, stop in zip(*byte_repeats._settle(own, size)) for at in range(start, stop)}
        assert not number or cut == found
        found = cut
    out = byte_repeats.remove_repeated_bytes(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3), size=size)
    assert sorted([(*row[:4], bytes(row[4])) for row in out.collect()], key=str) == kept_plainly(docs, size)


def test_no_documents(spark):
    assert byte_repeats.remove_repeated_bytes(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_naming_documents_in_many_groups_takes_few_bytes():
    pick = random.Random(3)
    pieces = [(n, 0, pick.randbytes(2_000)) for n in range(200)]
    ids, keys = np.arange(10**12, 10**12 + 200, dtype="<i8"), np.zeros(200, "<i4")
    rows = [row for row in byte_repeats._snippets(ids, keys, pieces, 50, 20) if "text" in row]
    named = sum(len(row["doc_keys"]) // 4 for row in rows)
    assert named > 3_000 and sum(len(row["doc_ids"]) for row in rows) < 2 * named
    assert {int(i) for row in rows for i in byte_repeats._unpack_ids(row["doc_ids"], len(row["doc_keys"]) // 4)} == set(ids.tolist())
