"""How many players are online at once, and when most are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from battlelake.functions.battle import side_tags
from battlelake.plans.battles import keyed_battles
from battlelake.session import use_utc
from battlelake.sources import tables

#: How long a player counts as online after a battle has begun.
IDLE = dt.timedelta(minutes=30)
_HOUR, _DAY = 3_600_000_000, 86_400_000_000


def _start_of(moment: Column, length: int) -> Column:
    return moment - F.pmod(moment, F.lit(length))


def peak_players_online(battles: DataFrame, idle: dt.timedelta = IDLE) -> DataFrame:
    """Per UTC day: the largest number of players online at one moment, and the earliest such moment.

    Time spans are cut at full hours, so that each hour knows everyone who is online in it.  Hours are then
    counted on their own: no running total crosses them, and no task holds more than an hour of one player, or an
    hour's moments.  Overlapping spans of a player, copies of a battle among them, count once.
    """
    tags = F.array_compact(F.concat(side_tags("team"), side_tags("opponent")))
    length = idle // dt.timedelta(microseconds=1)
    seen = keyed_battles(battles).select(F.unix_micros("battle_time").alias("at"), F.explode(tags).alias("tag"))
    hours = F.sequence(_start_of(F.col("at"), _HOUR), _start_of(F.col("at") + length - 1, _HOUR), F.lit(_HOUR))
    spans = seen.select("tag", "at", F.explode(hours).alias("hour")).select(
        "tag", "hour", F.greatest("at", "hour").alias("start"), F.least(F.col("at") + length, F.col("hour") + _HOUR).alias("end"))
    # all spans are equally long, so of those before, the last one ends last
    earlier = F.lag("end").over(Window.partitionBy("tag", "hour").orderBy("start", "end"))
    spans = spans.select("hour", F.greatest("start", earlier).alias("start"), "end")
    changes = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    moments = spans.select("hour", F.inline(changes)).groupBy("hour", "at").agg(F.sum("change").alias("change"))
    online = moments.select("hour", "at", F.sum("change").over(Window.partitionBy("hour").orderBy("at")).alias("players"))
    peaks = online.groupBy(_start_of(F.col("hour"), _DAY).alias("day")).agg(F.min(F.struct((-F.col("players")).alias("players"), "at")).alias("peak"))
    return peaks.select(F.date_from_unix_date((F.col("day") / _DAY).cast("int")).alias("day"), (-F.col("peak.players")).alias("peak_players"),
                        F.timestamp_micros("peak.at").alias("peak_time"))


def run_peak_players_online(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return peak_players_online(tables.battles(spark, root))
