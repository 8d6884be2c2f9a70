"""Near-duplicate embeddings by iterative quantisation and multi-index hashing.

A rotation of the principal axes is learned on a bounded sample so that the signs of the rotated
coordinates make balanced binary codes: vectors at a small angle differ in few bits.  Codes are cut
into bytes, one hash table each, and vectors meet where a whole byte agrees.  At a cosine of 0.98 a bit
differs with a probability of about 0.06, so fewer than one pair in a thousand misses all eight tables.
Every pair that meets is checked with the original vectors in double precision.

Equal vectors collapse first.  A crowded bucket is cut into tiles that meet in pairs, each in a task of
its own.  Tasks return counts and a spanning forest of links, never all pairs; a pair that meets in
several tables counts in the first.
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

SAMPLE_VECTORS = 10_000
TILE = 2_048
TABLES = 8


def learn_rotation(sample: np.ndarray, bits: int = 64, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """(centre, projection): the signs of ``(v - centre) @ projection`` are the code of a unit vector.

    Alternates between the nearest binary codes and the rotation that fits them best.  Short vectors get
    random directions besides their principal axes, to fill all bits.
    """
    random = np.random.default_rng(7)
    centre = sample.mean(axis=0)
    centred = sample - centre
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :bits]
    turned = centred @ axes
    rotation = np.linalg.qr(random.normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(turned.T @ np.where(turned @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    extra = random.normal(size=(sample.shape[1], bits - axes.shape[1]))
    return centre, np.concatenate([axes @ rotation, extra], axis=1)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def usable(vector: Column) -> Column:
    """Whether a vector can have a cosine: not null, no null or non-finite component, not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                  min_cosine: float = 0.98, sample_vectors: int = SAMPLE_VECTORS, tile: int = TILE) -> DataFrame:
    """Link vectors of the same label, and the same length, whose cosine reaches ``min_cosine``.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (whether that is its own).  Vectors that are
    null, zero or hold null or non-finite components, and those without a label, link with nothing.
    """
    vector = F.col(vector_col).cast("array<double>")
    content = [F.xxhash64(F.lit(salt), F.col(label_col), F.size(vector), vector) for salt in (1, 2)]
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.when(usable(vector) & F.col(label_col).isNotNull(), F.struct(
        content[0].alias("h1"), content[1].alias("h2"))).alias("content"), F.col(label_col).alias("label"), vector.alias("v"))
    distinct = rows.where("content is not null").groupBy("content").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"), F.first("label").alias("label"), F.first("v").alias("v"))
    distinct = write_and_read(distinct.select(F.monotonically_increasing_id().alias("node"), "*"), "vectors")
    links = write_and_read(_links(distinct, min_cosine, sample_vectors, tile), "vector-links")

    near = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(links, "node", "other")
    nodes = (distinct.select("node", "content", "copies", "first_id").join(near, "node", "left").join(groups, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    least = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    nodes = nodes.join(least, "component").select("content", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "content").join(nodes, "content", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def _links(distinct: DataFrame, min_cosine: float, sample_vectors: int, tile: int) -> DataFrame:
    """(node, links, other): how many rows each distinct vector links to, and links that span its group."""
    sample = distinct.orderBy("content").limit(sample_vectors).select("v").toPandas()["v"]
    models = {}
    for size in {len(v) for v in sample}:
        models[size] = learn_rotation(unit_rows(np.stack([v for v in sample if len(v) == size])))
    models = distinct.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("bigint")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            codes = np.zeros(len(batch), dtype="int64")
            sizes = batch.map(len).to_numpy()
            for size in np.unique(sizes):
                if size not in models.value:  # a length that the sample lacks
                    models.value[size] = np.zeros(size), np.random.default_rng(size).normal(size=(size, 64))
                centre, projection = models.value[size]
                signs = (unit_rows(np.stack(batch[sizes == size])) - centre) @ projection > 0
                codes[sizes == size] = np.packbits(signs, axis=1, bitorder="little").view("<i8")[:, 0]
            yield pd.Series(codes)

    coded = distinct.select("node", "copies", "label", "v", F.size("v").alias("size"), code("v").alias("code"))
    placed = coded.select("*", F.posexplode(F.array(*[F.shiftrightunsigned("code", 8 * t).bitwiseAND(255) for t in range(TABLES)])).alias("table", "byte"))
    bucket = ["label", "size", "table", "byte"]
    crowd = placed.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("tiles"), F.count(F.lit(1)).alias("members")).where("members > 1")
    placed = placed.join(crowd, bucket).withColumn("own", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    met = placed.select(*bucket, "node", "copies", "code", "v", "own", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("partner"))
    met = met.withColumn("low", F.least("own", "partner")).withColumn("high", F.greatest("own", "partner"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            starts = np.nonzero((rest[meeting] != rest[meeting].shift()).any(axis=1))[0]
            for low, high in zip(starts[:-1], starts[1:]):  # the last may go on in the next batch
                yield _compare(rest[low:high], min_cosine)
            rest = rest[starts[-1]:].reset_index(drop=True) if len(starts) else None
        if rest is not None and len(rest):
            yield _compare(rest, min_cosine)

    meeting = [*bucket, "low", "high"]
    return met.repartition(*meeting).sortWithinPartitions(*meeting).mapInPandas(search, "node bigint, links bigint, other bigint")


def _compare(met: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links between two tiles of a bucket, or within one, that no earlier table has shown."""
    low, high, table = met["low"].iat[0], met["high"].iat[0], int(met["table"].iat[0])
    nodes, copies, own = (met[c].to_numpy() for c in ("node", "copies", "own"))
    codes, units = met["code"].to_numpy().view("uint64"), unit_rows(np.stack(met["v"].to_numpy()))
    left = np.arange(len(met)) if low == high else np.nonzero(own == low)[0]
    right = left if low == high else np.nonzero(own == high)[0]
    forest, links = LinkForest(nodes), np.zeros(len(met), dtype="int64")
    for k in range(0, len(left), 256):
        a, b = np.nonzero(units[left[k:k + 256]] @ units[right].T >= min_cosine)
        a, b = left[a + k], right[b]
        apart = (codes[a] ^ codes[b]).view("uint8").reshape(-1, 8)
        first = (apart[:, :table] != 0).all(axis=1) & (a != b)
        a, b = a[first], b[first]
        np.add.at(links, a, copies[b])
        if low != high:
            np.add.at(links, b, copies[a])
        forest.link(a, b)
    linked = np.nonzero(links)[0]
    return pd.DataFrame({"node": nodes[linked], "links": links[linked], "other": nodes[forest.roots(linked)]})
