"""Draw the documents that look most like a target text collection, by importance resampling.

A document's weight is the sum over its features (runs of words) of how much commoner the feature's hash
bucket is among the target texts than among all documents.  Adding Gumbel noise to the weights turns
"take the highest scores" into drawing without replacement in proportion to them.  The noise comes from a
hash of the document id, so every run draws the same documents.

The gains of all buckets fit into one array of fixed size, and a weight is a sum of its entries.  Scores are
written once.  The lowest score drawn is then found by halving the range of scores, counting all rows above
several thresholds in each pass; ties at that score are cut by document id in the same way.  No sort sees the
documents that aren't drawn.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from battlelake.session import write_and_read

#: Digits, letters and bytes beyond ASCII make up words, A-Z change case, and all else separates.
_TABLE = bytes(code if chr(code).isalnum() or code > 127 else 32 for code in range(256)).lower()
#: How often one pass over the scores halves the range that is left.
HALVINGS = 4


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> Iterator[np.ndarray]:
    """For each text the buckets of its runs of 1 to ``longest`` consecutive words, repeats included."""
    for text in texts:
        words = text.as_py().translate(_TABLE).split() if text.is_valid else []
        runs = words + [b" ".join(words[at:at + size]) for size in range(2, longest + 1) for at in range(len(words) - size + 1)]
        yield np.fromiter(map(zlib.crc32, runs), dtype=np.int64, count=len(runs)) % buckets


def bucket_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> list[int]:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for hit in feature_buckets(batch.column(0), longest, buckets):
                np.add.at(counts, hit, 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(counts)], names=["bucket", "n"])

    totals = [0] * buckets
    rows = texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket bigint, n bigint")
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # no more rows than buckets
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed share of the target to that of the source."""
    all_source, all_target = float(sum(source) + len(source)), float(sum(target) + len(target))
    return [math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target))) for s, t in zip(source, target)]


def highest(rows: DataFrame, column: str, wanted: int) -> tuple[int, int]:
    """The largest value that at least ``wanted`` rows reach, and how many rows lie above it.

    ``wanted`` is at least 1 and at most the number of rows; the column is an integer without nulls.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:  # the value lies in [low, high], and ``above`` rows exceed high
        step = max(1, (high - low) >> HALVINGS)
        marks = list(range(low + 1, high + 1, step))
        counts = rows.agg(*[F.count_if(F.col(column) >= mark) for mark in marks]).first()
        reached = sum(count >= wanted for count in counts)  # counts fall as marks rise
        if reached < len(marks):
            high, above = marks[reached] - 1, counts[reached]
        if reached:
            low = marks[reached - 1]
    return low, above


def _ranked(drawn: DataFrame) -> DataFrame:
    """``drawn`` with its place by falling score, then rising id: places within ranges, after all earlier ranges."""
    dealt = drawn.repartitionByRange(F.col("score").desc(), "doc_id", "n_features").sortWithinPartitions(F.col("score").desc(), "doc_id", "n_features")
    placed = write_and_read(dealt.withColumn("place", F.monotonically_increasing_id()), "drawn")
    part = F.shiftright("place", 33).cast("int")
    sizes = {row["part"]: row["count"] for row in placed.groupBy(part.alias("part")).count().collect()}  # one row per range
    before = [0]
    for number in range(max(sizes)):
        before.append(before[-1] + sizes.get(number, 0))
    within = F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("rank", F.get(_constant(before), part) + within + 1).drop("place")


def _constant(numbers: list[int]) -> Column:
    """An array that tasks receive once, not as one expression per entry."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1, buckets: int = 10_000,
             seed: str = "2024", id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred (rounded down) are drawn and
    ranked from 1; the others' rank is null.  Ties go to the smaller id.  A null or empty text has no features
    and weight 0.  A document without an id has no score and is never drawn nor counted.  Repeated rows are
    documents of their own with one score; if only some of them fit, any of them do.
    """
    source_counts = bucket_counts(docs, text_col, longest, buckets)
    gains = bucket_gains(source_counts, bucket_counts(target, target_col, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = np.array(gains)
        for batch in batches:
            sizes, weights = [], []
            for hit in feature_buckets(batch.column(1), longest, buckets):
                sizes.append(len(hit))
                weights.append(int(gain[hit].sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())], names=["doc_id", "n_features", "weight"])

    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 4294967296.0)))
    weighed = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary")).mapInArrow(weigh, "doc_id bigint, n_features bigint, weight bigint")
    # so many words have so many runs
    runs = sum(max(min_words - size, 0) for size in range(longest))
    scores = write_and_read(weighed.select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
        ((F.col("n_features") >= runs) & F.col("doc_id").isNotNull()).alias("eligible")), "document-scores")

    columns = ["doc_id", "n_features", "weight", "score"]
    eligible = scores.where("eligible")
    wanted = percent * eligible.count() // 100
    if not wanted:
        return scores.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    cutoff, above = highest(eligible, "score", wanted)
    tied = eligible.where(F.col("score") == cutoff).select(F.bitwise_not("doc_id").alias("place"))  # falls as ids rise
    last = ~highest(tied, "place", wanted - above)[0]
    draws = F.col("eligible") & ((F.col("score") > cutoff) | (F.col("score") == cutoff) & (F.col("doc_id") <= last))
    rank = F.when(F.col("rank") <= wanted, F.col("rank"))  # repeated rows of the last id may be one too many
    return scores.where(~draws | F.col("score").isNull()).select(*columns, F.lit(None).cast("bigint").alias("rank")).unionByName(
        _ranked(scores.where(draws).select(columns)).select(*columns, rank.alias("rank")))
