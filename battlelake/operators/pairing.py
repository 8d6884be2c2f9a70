"""Positional pairing: number rows inside a group and pair two sides by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from battlelake.operators.reshape import col


def with_row_index(df: DataFrame, name: str, partition_by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Append a 0-based row number within ``partition_by`` following ``order_by``.

    ``order_by`` must be a total order inside each group, so the numbers never
    depend on partitioning, file order or reruns.  Partitioning by a record key
    keeps every group to one record's rows.
    """
    window = Window.partitionBy(*[col(c) for c in partition_by]).orderBy(*[col(c) for c in order_by])
    return df.withColumn(name, (F.row_number().over(window) - 1).cast("long"))


def positional_join(left: DataFrame, right: DataFrame, keys: Sequence[str], position: str = "pos") -> DataFrame:
    """Inner join of two numbered sides on ``keys`` plus their ``position``.

    The n-th left row of a group meets the n-th right row of the same group;
    the surplus of the longer side is dropped.  Spark chooses the strategy.
    """
    return left.join(right, [*keys, position], "inner")


def zip_shortest(left: Column, right: Column, left_name: str = "l", right_name: str = "r") -> Column:
    """Pair two arrays element by element, up to the shorter length.

    Gives an array of structs ``(left_name, right_name)``; null when either array
    is null.  This pairs inside one row, with no join and no shuffle.
    """
    n = F.least(F.size(left), F.size(right))
    n = F.when(n < 0, F.lit(0)).otherwise(n)
    return F.zip_with(F.slice(left, 1, n), F.slice(right, 1, n),
                      lambda a, b: F.struct(a.alias(left_name), b.alias(right_name)))
