"""Drawing documents like a target, against a plain version in Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from battlelake.llm import resampling

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def features(text: str | None, longest: int) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower)
    return [" ".join(found[at:at + size]) for size in range(1, longest + 1) for at in range(len(found) - size + 1)]


def drawn_plainly(docs: list, target: list, percent: int, min_words: int, longest: int, buckets: int) -> set:
    def hit(text):
        return [zlib.crc32(name.encode()) % buckets for name in features(text, longest)]

    source, wanted = [0] * buckets, [0] * buckets
    for counts, texts in ((source, [text for _, text, _ in docs]), (wanted, target)):
        for text in texts:
            for bucket in hit(text):
                counts[bucket] += 1
    gains = [math.floor(1000 * math.log((t + 1) * (sum(source) + buckets) / ((s + 1) * (sum(wanted) + buckets)))) for s, t in zip(source, wanted)]
    rows = []
    for doc_id, text, _ in docs:
        weight = sum(gains[bucket] for bucket in hit(text))
        chance = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((chance + 0.5) / 2**32)))
        rows.append((doc_id, len(hit(text)), weight, score, len(features(text, 1)) >= min_words))
    order = sorted((row for row in rows if row[4]), key=lambda row: (-row[3], row[0]))
    ranks = {row[0]: place for place, row in enumerate(order[:percent * len(order) // 100], 1)}
    return {(*row[:4], ranks.get(row[0])) for row in rows}


@pytest.mark.parametrize("percent, min_words, longest", [(10, 20, 1), (37, 1, 2), (100, 0, 3), (0, 1, 1)])
def test_draws_what_a_plain_version_draws(spark, percent, min_words, longest):
    pick = random.Random(percent)
    vocabulary = ["Apple", "äpfel", "ÄPFEL", "x1", "the", "of", "日本", "Zeta", "I"]
    docs = [(i - 40, " ,-".join(pick.choice(vocabulary) for _ in range(pick.randrange(60))), 0) for i in range(120)] + [(500, None, 0), (501, "", 0), (502, "_ -", 0), (503, "of " * 50_000, 0)]
    target = ["the Apple of 日本", "x1 the the", None, ""]
    out = resampling.resample(spark.createDataFrame(docs, "doc_id bigint, text string, score int").repartition(5), spark.createDataFrame([(t,) for t in target], "text string"),
                              percent, min_words, longest, buckets=50)
    assert out.columns == COLUMNS
    assert {tuple(row) for row in out.collect()} == drawn_plainly(docs, target, percent, min_words, longest, 50)


def test_null_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c")] * 3 + [(7, "a b c")] * 10, "doc_id bigint, text string")
    out = resampling.resample(docs, docs.limit(0), percent=50, min_words=1).collect()
    assert len(out) == 13 and sorted(row["rank"] for row in out if row["rank"]) == [1, 2, 3, 4, 5]
    assert all(row["score"] is None and row["rank"] is None for row in out if row["doc_id"] is None)
    assert resampling.resample(docs.limit(0), docs).collect() == []


def test_highest_halves_down_to_the_value(spark):
    values = [-(1 << 62), -5, -5, 0, 3, 3, 3, 1 << 62]
    rows = spark.createDataFrame([(value,) for value in values], "v bigint")
    for wanted in range(1, len(values) + 1):
        value = sorted(values, reverse=True)[wanted - 1]
        assert resampling.highest(rows, "v", wanted) == (value, sum(v > value for v in values))
