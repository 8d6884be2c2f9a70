"""Ordered scans per key that stay balanced when one key holds a large share of rows.

Per-player sequences (running totals, previous values, streaks, sessions) are
defined over a player's whole history.  A plain ``Window.partitionBy(key)``
sends that whole history to one task, and a single hot player can hold a large
share of all rows.  :func:`ordered_scan` splits each key's sequence into
buckets (for example UTC hours of the battle time) and computes in two levels:

1. a window per ``(key, bucket)`` gives the local index, local running
   aggregates and the local previous row;
2. a small table of per-``(key, bucket)`` summaries (count, totals, last row)
   gets a prefix scan per key; it holds one row per bucket, not per event;
3. the two are joined on ``(key, bucket)`` to give exact global values.

Every window group is one key's bucket, so its size is bounded by the
bucket's width instead of by the key's share of the data.  The bucket must be
non-decreasing along the order (a time bucket of the leading order column).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_bucket(ts: Column) -> Column:
    """Whole UTC hours since the epoch: a bucket for time-ordered scans."""
    return F.floor(F.unix_seconds(ts) / 3600).cast("long")


def ordered_scan(df: DataFrame, key: str, bucket: Column, order: Sequence[Column],
                 sums: Mapping[str, Column] | None = None,
                 previous: Mapping[str, Column] | None = None,
                 index: str | None = None) -> DataFrame:
    """Add per-key sequence values along ``order``, computed bucket by bucket.

    * ``index``: 1-based position of the row in its key's sequence (int);
    * ``sums``: name -> value; the running sum up to and including the row
      (null values count as 0);
    * ``previous``: name -> value; the previous row's value (null for the first
      row).  ``prev_exists`` tells a first row from a previous null value.

    ``order`` lists plain ascending expressions (nulls first) forming a total
    order within each key, so results are deterministic.
    """
    sums = dict(sums or {})
    previous = dict(previous or {})
    staged = df.withColumn("_bucket", bucket)
    for name, value in sums.items():
        staged = staged.withColumn(f"_v_{name}", F.coalesce(value.cast("long"), F.lit(0)))
    prev_struct = F.struct(*[value.alias(name) for name, value in previous.items()], F.lit(True).alias("_exists"))
    staged = staged.withColumn("_p", prev_struct)

    local_w = Window.partitionBy(key, "_bucket").orderBy(*order)
    running = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.select(
        "*",
        F.row_number().over(local_w).alias("_lidx"),
        *[F.sum(f"_v_{n}").over(running).alias(f"_ls_{n}") for n in sums],
        F.lag("_p").over(local_w).alias("_lprev"),
    )

    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    summary = staged.groupBy(key, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(f"_v_{n}").alias(f"_s_{n}") for n in sums],
        F.max_by("_p", order_struct).alias("_last"),
    )
    across = Window.partitionBy(key).orderBy("_bucket")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(
        key, "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_s_{n}").over(before), F.lit(0)).alias(f"_soff_{n}") for n in sums],
        F.lag("_last").over(across).alias("_plast"),
    )

    joined = local.join(prefix, [key, "_bucket"])
    prev = F.when(F.col("_lidx") == 1, F.col("_plast")).otherwise(F.col("_lprev"))
    out = joined.withColumn("_prev", prev)
    if index:
        out = out.withColumn(index, (F.col("_lidx") + F.col("_off")).cast("int"))
    for name in sums:
        out = out.withColumn(name, F.col(f"_ls_{name}") + F.col(f"_soff_{name}"))
    for name in previous:
        out = out.withColumn(name, F.col("_prev").getField(name))
    if previous:
        out = out.withColumn("prev_exists", F.coalesce(F.col("_prev._exists"), F.lit(False)))
    helper = ["_bucket", "_p", "_lidx", "_lprev", "_off", "_plast", "_prev"]
    helper += [f"_v_{n}" for n in sums] + [f"_ls_{n}" for n in sums] + [f"_soff_{n}" for n in sums]
    return out.drop(*helper)

