"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from battlelake.session import write_and_read


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every linked node that isn't its component's smallest node.

    ``links`` holds undirected links between node ids of an orderable type; nulls and self-links
    are ignored.  A node missing from the result is its own component, so callers use
    ``coalesce(component, node)`` after a left join.

    Each round hangs a node's larger neighbours, then its smaller ones, on the smallest of them
    (large star, small star).  The links shrink to one star per component in a number of rounds
    that grows with the logarithm of the component's size, not with its diameter, and the loop
    ends only when a round changes nothing.  Every round is written as a table, so a lost executor
    costs one round at most.
    """
    a, b = F.col("a"), F.col("b")
    edges = write_and_read(
        links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (a != b)).distinct(), "components")
    state = _digest(edges)
    while state[0]:
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where(b > a).join(low, "a").select(b.alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        edges = write_and_read(
            small.where(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
            .unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "components")
        before, state = state, _digest(edges)
        if state == before:
            break
    return edges.select(a.alias("node"), b.alias("component"))


def _digest(edges: DataFrame) -> tuple:
    """Row count and an order-free hash, equal for equal link tables."""
    return tuple(edges.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first())
