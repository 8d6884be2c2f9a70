"""Near-duplicate texts by SimHash, compared exactly in tiles.

A text's fingerprint holds, for each of 64 bits, whether more than half of its word shingles' hashes
set it.  Texts link when their fingerprints differ in few bits, and linked texts form groups.

Equal fingerprints collapse first, so groups of copies cost one row.  The distinct fingerprints are
then laid out in tiles by their number of set bits.  Two fingerprints within a radius differ in that
number by no more than the radius, so only neighbouring tiles meet; numpy compares those completely.
A tile pair returns a spanning forest of its links, never all pairs.  Work is still quadratic in the
number of distinct fingerprints, at about a nanosecond a pair, spread evenly over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from battlelake.llm.forest import LinkForest
from battlelake.operators.components import connected_components
from battlelake.session import write_and_read

TILE = 65_536
_BLOCK = 262_144  # fingerprint pairs that one numpy step compares


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash (as bigint) of each text's word shingles.

    A-Z are lower-cased; words are runs without ASCII white space.  Repeated shingles count each
    time.  A text with fewer words than a shingle is one shingle; one without words, or null, gets 0.
    """

    @F.pandas_udf("bigint")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(text, shingle) for text in texts], dtype="int64")

    return simhash(F.coalesce(text.cast("binary"), F.lit(b"")))


def text_fingerprint(text: bytes, shingle: int) -> int:
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[k:k + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def link_fingerprints(fingerprints: DataFrame, column: str = "fingerprint", radius: int = 3, tile: int = TILE) -> DataFrame:
    """(a, b): links that connect the distinct fingerprints whose bits differ in at most ``radius`` places.

    The links found span every group of linked fingerprints; they aren't all pairs.
    """
    distinct = fingerprints.select(F.col(column).alias("f")).where(F.col("f").isNotNull()).distinct()
    distinct = write_and_read(distinct.withColumn("ones", F.bit_count("f")), "fingerprints")
    counts = dict(distinct.groupBy("ones").count().collect())  # 65 rows at most
    chunks = F.create_map(*[F.lit(x) for n, rows in counts.items() for x in (n, -(-rows // tile))] or [F.lit(0), F.lit(1)])
    tiles = (distinct.withColumn("chunk", F.pmod(F.xxhash64("f"), chunks[F.col("ones")]).cast("int"))
             .groupBy("ones", "chunk").agg(F.collect_list("f").alias("f")).withColumn("own", F.struct("ones", "chunk")))
    others = tiles.select("f", "own", F.explode(F.sequence(F.col("ones") - radius, F.col("ones") + radius)).alias("ones"))
    others = others.withColumn("n", chunks[F.col("ones")]).where("n > 0").select(
        "f", "own", "ones", F.explode(F.sequence(F.lit(0), (F.col("n") - 1).cast("int"))).alias("chunk"))
    others = others.select("f", "own", F.struct("ones", "chunk").alias("other"))
    met = others.select(F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
                        (F.col("own") > F.col("other")).alias("second"), "f")

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        sides = [np.concatenate([np.asarray(x, dtype=np.int64) for x in part] or [np.empty(0, np.int64)])
                 for part in (pdf.f[~pdf.second], pdf.f[pdf.second])]
        left, right = sides[0], sides[1] if len(sides[1]) else sides[0]
        forest = LinkForest(np.concatenate(sides))
        shift = len(left) if len(sides[1]) else 0
        step = max(1, _BLOCK // max(1, len(right)))
        for k in range(0, len(left), step):
            apart = np.bitwise_count(left[k:k + step, None].view(np.uint64) ^ right[None, :].view(np.uint64))
            a, b = np.nonzero(apart <= radius)
            forest.link(a + k, b + shift)
        return pd.DataFrame(forest.edges(), columns=["a", "b"])

    return met.groupBy("one", "two").applyInPandas(compare, "a bigint, b bigint")


def near_duplicate_groups(fingerprints: DataFrame, id_col: str = "doc_id", column: str = "fingerprint", radius: int = 3) -> DataFrame:
    """(fingerprint, component_id): each distinct fingerprint with the smallest id of the texts it connects to.

    A null id never names a group that has another id.
    """
    groups = connected_components(link_fingerprints(fingerprints, column, radius))
    rows = fingerprints.groupBy(F.col(column).alias("fingerprint")).agg(F.min(id_col).alias("id"))
    rows = rows.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "id", F.coalesce("component", "fingerprint").alias("component"))
    least = rows.groupBy("component").agg(F.min("id").alias("component_id"))
    return rows.join(least, "component").select("fingerprint", "component_id")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per text: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable by links.

    Repeated rows each get their row.  Texts without words share fingerprint 0 and link like others.
    """
    marked = write_and_read(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle).alias("fingerprint")), "simhash")
    groups = near_duplicate_groups(marked, radius=radius)
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of each group of near-duplicate texts, that with the smallest id (any of several equal ones; a null id comes last).

    Rows are numbered in scan order, so ``docs`` should be read from files, whose order is stable.
    """
    numbered = docs.withColumn("__row", F.monotonically_increasing_id())
    marked = write_and_read(numbered.select("__row", F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fingerprint")), "simhash")
    groups = connected_components(link_fingerprints(marked, radius=radius)).withColumnRenamed("node", "fingerprint")
    first = marked.groupBy("fingerprint").agg(F.min(F.struct(F.col("id").isNull(), "id", "__row")).alias("first")).join(groups, "fingerprint", "left")
    kept = first.groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first")).select("first.__row")
    return numbered.join(kept, "__row", "left_semi").drop("__row")
