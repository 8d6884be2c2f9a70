"""Glicko ratings of players, with a day as the rating period."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from battlelake.plans.battles import distinct_battles
from battlelake.session import work_root, write_and_read
from battlelake.sources import tables

START_RATING, START_DEVIATION = 1500.0, 350.0
DAILY_GROWTH = 34.6  # of the deviation, added in squares for each day that begins
Q = math.log(10) / 400


def ranked_games(battles: DataFrame) -> DataFrame:
    """(day, tag, rival, score) of both players of every ranked battle of one against one."""
    ranked = battles.where("type in ('ladder', 'rankedLeague') and size(team) = 1 and size(opponent) = 1")
    d = distinct_battles(ranked, ["team", "opponent"], (), ("crowns", "tag"))
    t, o = F.get("team", F.lit(0)), F.get("opponent", F.lit(0))
    score = (1 + F.signum(t["crowns"] - o["crowns"])) / 2
    both = F.array(F.struct(t["tag"].alias("tag"), o["tag"].alias("rival"), score.alias("score")),
                   F.struct(o["tag"].alias("tag"), t["tag"].alias("rival"), (1 - score).alias("score")))
    return d.select("day", F.explode(both).alias("g")).select("day", "g.*").where("tag is not null and rival is not null and score is not null")


def player_period_rating(battles: DataFrame) -> DataFrame:
    """Per day and player with a ranked game: rating and deviation after the day, and the day's games.

    All players are updated at once from the values they begin the day with, so a day is one join and one
    aggregation, however many games it has.  Every day's ratings are written as a table, which the next
    day starts from.
    """
    games = write_and_read(ranked_games(battles), "ranked-games")
    days = [r.day for r in games.select("day").distinct().orderBy("day").collect()]
    ratings = battles.sparkSession.createDataFrame([], "tag string, rating double, deviation double, day date, n_battles bigint")
    history = [ratings]
    for day in days:
        ratings = write_and_read(_after(ratings, games.where(F.col("day") == day), F.lit(day)), "ratings")
        history.append(ratings.where(F.col("day") == day))
    return reduce(DataFrame.unionByName, history).select("day", "tag", "rating", "deviation", "n_battles")


def _after(ratings: DataFrame, games: DataFrame, day: Column) -> DataFrame:
    """All players' latest ratings once the games of ``day`` are counted."""
    aged = F.sqrt(F.pow("deviation", F.lit(2)) + F.date_diff(day, "day") * DAILY_GROWTH ** 2)
    begin = ratings.select("tag", "rating", F.least(aged, F.lit(START_DEVIATION)).alias("deviation"))
    rivals = begin.toDF("rival", "rival_rating", "rival_deviation")
    # every day joins again, and all players' ratings would pass through the driver each time to be broadcast
    known = games.drop("day").join(begin.hint("merge"), "tag", "left").join(rivals.hint("merge"), "rival", "left").fillna({
        "rating": START_RATING, "rival_rating": START_RATING, "deviation": START_DEVIATION, "rival_deviation": START_DEVIATION})
    weight = 1 / F.sqrt(1 + 3 * (Q * F.col("rival_deviation") / math.pi) ** 2)
    terms = known.withColumn("weight", weight).withColumn(
        "expected", 1 / (1 + F.pow(F.lit(10.0), -F.col("weight") * (F.col("rating") - F.col("rival_rating")) / 400)))
    sums = terms.groupBy("tag", "rating", "deviation").agg(
        F.sum(F.col("weight") ** 2 * F.col("expected") * (1 - F.col("expected"))).alias("information"),
        F.sum(F.col("weight") * (F.col("score") - F.col("expected"))).alias("surprise"), F.count(F.lit(1)).alias("n_battles"))
    precision = 1 / F.col("deviation") ** 2 + Q ** 2 * F.col("information")
    played = sums.select("tag", (F.col("rating") + Q / precision * F.col("surprise")).alias("rating"), (1 / F.sqrt(precision)).alias("deviation"),
                         day.alias("day"), "n_battles")
    return ratings.join(played.hint("merge"), "tag", "left_anti").unionByName(played)


def run_player_period_rating(spark: SparkSession, root: str) -> DataFrame:
    work_root(spark)
    return player_period_rating(tables.battles(spark, root))
