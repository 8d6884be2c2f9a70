"""How sure a card's win rate is."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from battlelake.plans.battles import deck_cards, win_flag
from battlelake.plans.card_stats import player_decks
from battlelake.session import use_utc
from battlelake.sources import tables

BAGS = 1024
DRAWS = 1000


def card_win_rate_intervals(battles: DataFrame, confidence: float = 0.95, bags: int = BAGS, draws: int = DRAWS) -> DataFrame:
    """Per card: decks with it, their win rate, and the bounds that hold the true rate with ``confidence``.

    Decks of one battle don't win independently, so whole battles are resampled.  A hash puts each battle into one of
    ``bags``, and one pass over the battles counts every card's decks and wins per bag.  A resample weighs the bags
    by Poisson draws that depend on the bag's number alone, so the result is the same however the table is partitioned.
    Bounds are quantiles of the resampled rates.  They need some dozens of decks to be right.
    """
    decks = player_decks(battles).withColumn("bag", F.pmod(F.xxhash64("battle_key"), F.lit(bags)).cast("int"))
    counts = deck_cards(decks, ["result", "bag"]).groupBy("card_id", "bag").agg(F.count(F.lit(1)).alias("n"), F.sum(win_flag()).alias("wins"))

    def bounds(card: pd.DataFrame) -> pd.DataFrame:
        weights = np.random.default_rng(bags).poisson(1.0, (bags, draws))[card["bag"]]
        total, wins = card["n"].to_numpy() @ weights, card["wins"].to_numpy() @ weights
        rates = wins[total > 0] / total[total > 0]
        n, rate = card["n"].sum(), card["wins"].sum() / card["n"].sum()
        low, high = np.quantile(rates, [(1 - confidence) / 2, (1 + confidence) / 2])
        return pd.DataFrame([(card["card_id"].iloc[0], n, rate, low, high)], columns=["card_id", "n_decks", "win_rate", "low", "high"])

    # a group has a row per bag at most
    return counts.groupBy("card_id").applyInPandas(bounds, "card_id bigint, n_decks bigint, win_rate double, low double, high double")


def run_card_win_rate_intervals(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return card_win_rate_intervals(tables.battles(spark, root))
