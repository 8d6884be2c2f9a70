"""How many different players an arena reaches, over any range of dates.

Counts of different players can't be added up, so each day and arena keeps a sketch of its players instead.  Sketches
merge into that of a longer period or of several arenas without another look at the battles.  They are stored by the date on
which the battles' log files were fetched: a new date adds its sketches and reads nothing older, and a date that is
added again replaces its own.  Late battles are no special case, as a day may have sketches from several dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from battlelake.functions.battle import is_compact_time, side_tags, utc_day
from battlelake.session import scratch_path, use_utc
from battlelake.sources import tables

#: A sketch has two to the power of this many registers; the standard error is about 0.4%.
PRECISION = 16


def daily_sketches(battles: DataFrame) -> DataFrame:
    """(extracted_at, day, arena_id, players): the sketched player tags of each fetch date, battle day and arena."""
    none = F.array().cast("array<string>")
    tags = F.array_distinct(F.array_compact(F.concat(F.coalesce(side_tags("team"), none), F.coalesce(side_tags("opponent"), none))))
    seen = battles.where(is_compact_time("battleTime") & F.col("arena.id").isNotNull()).select(
        "extracted_at", utc_day("battleTime").alias("day"), F.col("arena.id").alias("arena_id"), F.explode(tags).alias("tag"))
    return seen.groupBy("extracted_at", "day", "arena_id").agg(F.hll_sketch_agg("tag", F.lit(PRECISION)).alias("players"))


def add_sketches(battles: DataFrame, store: str) -> None:
    """Add the battles of one or more fetch dates to the table of sketches at ``store``.

    ``battles`` holds all records of its dates; what the table has of these dates is replaced.
    """
    daily_sketches(battles).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("extracted_at").parquet(store)


def players_between(sketches: DataFrame, first: dt.date, last: dt.date, arenas: Sequence[int] | None = None) -> DataFrame:
    """One row with ``players``, the estimated number of different players from ``first`` to ``last`` in ``arenas`` (none given: all)."""
    asked = sketches.where(F.col("day").between(first, last))
    if arenas is not None:
        asked = asked.where(F.col("arena_id").isin(list(arenas)))
    return asked.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("players")), F.lit(0)).cast("double").alias("players"))


def rolling_reach(sketches: DataFrame, periods: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Per day and arena, ``players_<n>d``: the players of the ``n`` days that end with it, for each of ``periods``.

    Every day from the first to the last has a row for each arena with players in the longest period.
    """
    days = sketches.groupBy("day", "arena_id").agg(F.hll_union_agg("players").alias("players"))
    last = sketches.agg(F.max("day")).scalar()
    ends = F.sequence("day", F.least(F.date_add("day", max(periods) - 1), last))
    served = days.select(F.explode(ends).alias("end"), "arena_id", "day", "players")
    age = F.date_diff("end", "day")
    return served.groupBy(F.col("end").alias("day"), "arena_id").agg(*[
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(age < n, F.col("players")))), F.lit(0)).cast("double").alias(f"players_{n}d") for n in periods])


def run_player_reach(spark: SparkSession, root: str) -> DataFrame:
    """Build the table of sketches from the battles under ``root``, then answer from it alone."""
    use_utc(spark)
    store = scratch_path(spark, "player-reach")
    add_sketches(tables.battles(spark, root), store)
    return rolling_reach(spark.read.parquet(store))
