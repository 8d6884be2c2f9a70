"""Keys and ranks: battle hashes and per-group dense ranks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from battlelake.operators.reshape import col


def with_hash_key(df: DataFrame, name: str = "hash_id", parts: Sequence[str] = ("raw_file_name", "battleTime")) -> DataFrame:
    """Append the lowercase hex MD5 of ``parts`` concatenated with no separator.

    A null part gives a null key, so equal parts give equal keys and nothing is
    deduplicated: the same battle in two files gets two keys.
    """
    return df.withColumn(name, F.md5(F.concat(*[col(p) for p in parts])))


def with_dense_rank(df: DataFrame, name: str, partition_by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Append the 1-based dense rank of ``order_by`` (ascending, nulls first) within ``partition_by``.

    The window shuffles on ``partition_by``; callers should partition by a key
    whose groups are bounded (for battle logs: the source file, one API response).
    """
    window = Window.partitionBy(*[col(c) for c in partition_by]).orderBy(*[col(c).asc_nulls_first() for c in order_by])
    return df.withColumn(name, F.dense_rank().over(window))


def with_bucketed_dense_rank(df: DataFrame, name: str, key: str, order: str,
                             bucket: Callable[[Column], Column]) -> DataFrame:
    """:func:`with_dense_rank` of one ``order`` column within ``key``, safe when one key is hot.

    ``bucket`` maps an order value to its bucket and must never decrease along
    the order (nulls first), e.g. a fixed-length prefix of a text column.  The
    rank is computed over the distinct ``(key, order)`` values, which folds
    repeated rows map-side; each window then holds one key's bucket, and
    per-key offsets come from a prefix sum over bucket summaries (one row per
    bucket).  The values are exactly those of the plain dense rank.
    """
    values = (df.select(col(key).alias("_k"), col(order).alias("_o")).distinct()
              .withColumn("_b", bucket(F.col("_o"))))
    local = values.withColumn(
        "_lr", F.row_number().over(Window.partitionBy("_k", "_b").orderBy(F.col("_o").asc_nulls_first())))
    per_bucket = values.groupBy("_k", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_k").orderBy(F.col("_b").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(F.col("_k").alias("_ok"), F.col("_b").alias("_ob"),
                                F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranks = (local.join(offsets, F.col("_k").eqNullSafe(F.col("_ok")) & F.col("_b").eqNullSafe(F.col("_ob")))
             .select("_k", "_o", (F.col("_lr") + F.col("_off")).cast("int").alias(name)))
    joined = df.join(ranks, col(key).eqNullSafe(F.col("_k")) & col(order).eqNullSafe(F.col("_o")))
    return joined.select(*[col(c) for c in df.columns], F.col(name))
