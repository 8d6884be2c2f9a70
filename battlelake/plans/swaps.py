"""What swapping one card for another does to a deck."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from battlelake.plans.battles import win_flag
from battlelake.plans.card_stats import player_decks
from battlelake.session import use_utc
from battlelake.sources import tables


def card_swap_effect(battles: DataFrame) -> DataFrame:
    """Per pair of cards: mean win rates of decks with the one and with the other, all other cards equal.

    Each deck goes into an index once per card, under the deck without that card.  Decks that differ in one card
    meet there under what they share, so no two other decks are ever compared.  An entry of the index has at most
    one deck per card of the game.  A match of decks used ``m`` and ``n`` times weighs ``mn / (m + n)``, the
    precision of a difference between their rates.
    """
    decks = player_decks(battles).groupBy("deck").agg(F.count(F.lit(1)).alias("n_uses"), F.sum(win_flag()).alias("n_wins"))
    own = F.struct(F.col("card"), F.col("n_uses"), (F.col("n_wins") / F.col("n_uses")).alias("win_rate"))
    index = decks.select("deck", "n_uses", "n_wins", F.explode("deck").alias("card")).select(F.array_remove("deck", F.col("card")).alias("others"), own.alias("own"))
    alike = index.groupBy("others").agg(F.array_sort(F.collect_list("own")).alias("decks")).where(F.size("decks") > 1)
    first = alike.select(F.posexplode("decks").alias("at", "a"), "decks")
    pairs = first.select("a", F.explode(F.slice("decks", F.col("at") + 2, F.size("decks"))).alias("b"))
    weight = F.col("a.n_uses") * F.col("b.n_uses") / (F.col("a.n_uses") + F.col("b.n_uses"))
    total = F.sum(weight)
    return pairs.groupBy(F.col("a.card").alias("card_a"), F.col("b.card").alias("card_b")).agg(
        F.count(F.lit(1)).alias("n_pairs"), (F.sum(weight * F.col("a.win_rate")) / total).alias("win_rate_a"),
        (F.sum(weight * F.col("b.win_rate")) / total).alias("win_rate_b"))


def run_card_swap_effect(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return card_swap_effect(tables.battles(spark, root))
