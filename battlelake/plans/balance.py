"""What game updates do to the cards: usage and win rates of each update next to those of the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from battlelake.plans.battles import deck_cards, win_flag
from battlelake.plans.card_stats import player_decks
from battlelake.sources import tables


def balance_patch_report(battles: DataFrame, patches: DataFrame) -> DataFrame:
    """Per update and card used in it or in the one before: kinds of change, decks, usage and win rate, before and after.

    An update is in force until the next one.  The calendar has one row per update of the game, so it
    reaches the battles as a scalar array; all joins are between tables of updates and cards.
    """
    calendar = patches.where("released_at is not null").agg(F.sort_array(F.collect_set(F.struct("released_at", "patch_id"))).alias("releases"))
    in_force = F.size(F.filter("releases", lambda r: r["released_at"] <= F.col("battle_time")))
    d = player_decks(battles).withColumn("releases", calendar.scalar()).select(in_force.alias("place"), "deck", "result").where("place > 0")

    decks = d.groupBy("place").agg(F.count(F.lit(1)).alias("decks"))
    used = deck_cards(d, ["place", "result"]).groupBy("place", "card_id").agg(F.count(F.lit(1)).alias("n"), F.sum(win_flag()).alias("wins"))
    none = F.lit(0).cast("long")
    now = used.select("place", "card_id", "n", "wins", none.alias("prev_n"), none.alias("prev_wins"))
    before = used.select(F.col("place") + 1, "card_id", none, none, "n", "wins")
    both = now.union(before).groupBy("place", "card_id").agg(*[F.sum(c).alias(c) for c in ("n", "wins", "prev_n", "prev_wins")])

    order = calendar.select(F.posexplode("releases").alias("at", "r")).select((F.col("at") + 1).alias("place"), "r.patch_id")
    kinds = patches.select("patch_id", F.explode("changes").alias("c")).groupBy("patch_id", "c.card_id").agg(
        F.array_join(F.array_sort(F.collect_set("c.kind")), ",").alias("change"))
    prev_decks = decks.select((F.col("place") + 1).alias("place"), F.col("decks").alias("prev_decks"))
    rows = both.join(decks, "place").join(prev_decks, "place", "left").join(order, "place").join(kinds, ["patch_id", "card_id"], "left")
    return rows.select(
        "patch_id", "card_id", F.nullif("change", F.lit("")).alias("change"), F.col("n").alias("n_decks"), F.try_divide("n", "decks").alias("usage_rate"),
        F.try_divide("wins", "n").alias("win_rate"), F.try_divide("prev_n", "prev_decks").alias("prev_usage_rate"),
        F.try_divide("prev_wins", "prev_n").alias("prev_win_rate"))


def run_balance_patch_report(spark: SparkSession, root: str) -> DataFrame:
    return balance_patch_report(tables.battles(spark, root), tables.patches(spark, root))
