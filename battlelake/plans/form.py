"""What was known of a player when a battle began."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from battlelake.operators.sequence import hour_bucket
from battlelake.plans.battles import distinct_battles, player_battles
from battlelake.session import use_utc
from battlelake.sources import tables


def _last(array: Column, n: int) -> Column:
    return F.slice(array, F.greatest(F.size(array) - n + 1, F.lit(1)), F.lit(n))


def player_form_asof(battles: DataFrame, recent: int = 10) -> DataFrame:
    """Each player of each distinct battle with their trophies and results from strictly earlier battles.

    ``trophies`` are those after the last earlier battle that shows any, at ``trophies_time``.  ``recent_win_rate``
    is over the last ``n_recent`` earlier battles.  Players without a tag are left out.

    A player's history is cut into hours.  Within an hour, a window finds what came before; what came before the
    hour is carried over from one short summary per hour.  So the busiest player's history is spread over many tasks.
    """
    players = player_battles(distinct_battles(battles, ["team", "opponent"], (), ("tag", "crowns", "startingTrophies", "trophyChange")))
    before, change = F.col("player.startingTrophies"), F.coalesce("player.trophyChange", F.lit(0))
    shown = F.when(before.isNotNull(), F.struct((before + change).alias("trophies"), F.col("battle_time").alias("trophies_time")))
    rows = players.select("battle_key", "battle_time", F.col("player.tag").alias("tag"), hour_bucket(F.col("battle_time")).alias("hour"),
                          shown.alias("shown"), F.coalesce(F.col("result") == "win", F.lit(False)).alias("won")).where(F.col("tag").isNotNull())

    # battles of one moment don't know of each other, so they form one step of the history
    steps = rows.groupBy("tag", "hour", "battle_time").agg(F.array_sort(F.collect_list(F.struct("battle_key", "shown", "won"))).alias("battles"))
    showing = F.filter("battles", lambda battle: battle["shown"].isNotNull())
    steps = steps.withColumns({"shown": F.get(showing, F.size(showing) - 1)["shown"], "results": _last(F.col("battles.won"), recent)})

    def known(window) -> list[Column]:
        return [F.last("shown", ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1)).alias("shown"),
                F.flatten(F.collect_list("results").over(window.rowsBetween(-recent, -1))).alias("results")]

    within = steps.select("tag", "hour", "battles", F.struct(*known(Window.partitionBy("tag", "hour").orderBy("battle_time"))).alias("own"))
    timed = F.array_sort(F.collect_list(F.struct("battle_time", "results")))
    hours = steps.groupBy("tag", "hour").agg(F.max_by("shown", F.when(F.col("shown").isNotNull(), F.col("battle_time"))).alias("shown"), timed.alias("timed"))
    hours = hours.select("tag", "hour", "shown", _last(F.flatten("timed.results"), recent).alias("results"))
    carried = hours.select("tag", "hour", F.struct(*known(Window.partitionBy("tag").orderBy("hour"))).alias("carried"))

    form = within.join(carried, ["tag", "hour"]).select(
        "tag", F.explode("battles.battle_key").alias("battle_key"), F.coalesce("own.shown", "carried.shown").alias("shown"),
        _last(F.concat("carried.results", "own.results"), recent).alias("results"))
    n = F.size("results")
    return form.select("battle_key", "tag", "shown.trophies", "shown.trophies_time", n.alias("n_recent"),
                       F.when(n > 0, F.size(F.filter("results", lambda won: won)) / n).alias("recent_win_rate"))


def run_player_form_asof(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return player_form_asof(tables.battles(spark, root))
