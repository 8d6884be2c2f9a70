"""Days on which a card's usage moved to a new level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from battlelake.plans.battles import deck_cards
from battlelake.plans.card_stats import player_decks
from battlelake.session import use_utc, write_and_read
from battlelake.sources import tables

#: What a further level must gain in log-likelihood.
PENALTY = 20.0


def _log_likelihood(used: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Of ``used`` out of ``total`` decks at their own rate."""
    unused = total - used
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(used > 0, used * np.log(used / total), 0.0) + np.where(unused > 0, unused * np.log(unused / total), 0.0)


def level_starts(used: np.ndarray, total: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where the runs begin that split a series best, the first at 0.

    The best split of the first ``k`` days ends with some run and has the best split of the days before it, so
    each ``k`` is settled from the earlier ones.  Of equally good splits, one with the fewest runs is taken.
    """
    used, total = (np.concatenate([[0], np.cumsum(column)]).astype(float) for column in (used, total))
    cost, runs, start = np.zeros(len(used)), np.zeros(len(used), dtype=int), np.zeros(len(used), dtype=int)
    for end in range(1, len(used)):
        costs = cost[:end] + penalty - _log_likelihood(used[end] - used[:end], total[end] - total[:end])
        best = np.nonzero(costs <= costs.min() + 1e-12 * max(1.0, abs(costs.min())))[0]
        start[end] = best[np.argmin(runs[best])]
        cost[end], runs[end] = costs[start[end]], runs[start[end]] + 1
    found, end = [], len(used) - 1
    while end > 0:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def card_meta_breaks(battles: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Per card and day on which its share of decks moved to a new level: the shares before and after.

    Spark counts decks per day and card in one pass.  A card's series has one number per day, however many battles
    there are, and each is split on its own.
    """
    decks = player_decks(battles).select("day", F.array_append("deck", F.lit(None).cast("bigint")).alias("deck"))  # null counts the deck itself
    counts = write_and_read(deck_cards(decks, ["day"]).groupBy("day", "card_id").agg(F.count(F.lit(1)).alias("n")), "card-days")
    series = F.map_from_entries(F.collect_list(F.struct("day", "n")))
    every_day = counts.where("card_id is null").agg(F.array_sort(F.collect_list(F.struct("day", "n")))).scalar()
    cards = counts.where("card_id is not null").groupBy("card_id").agg(series.alias("used")).withColumn("days", every_day)
    cards = cards.select("card_id", F.col("days.day").alias("day"), F.col("days.n").alias("total"),
                         F.transform("days.day", lambda day: F.coalesce(F.try_element_at("used", day), F.lit(0))).alias("used"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for card, day, total, used in zip(batch["card_id"], batch["day"], batch["total"], batch["used"]):
                starts = level_starts(used, total, penalty)
                rates = np.add.reduceat(used, starts) / np.add.reduceat(total, starts)
                rows += [(card, day[at], before, after) for at, before, after in zip(starts[1:], rates, rates[1:])]
            yield pd.DataFrame(rows, columns=["card_id", "break_day", "usage_before", "usage_after"])

    return cards.mapInPandas(split, "card_id bigint, break_day date, usage_before double, usage_after double")


def run_card_meta_breaks(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return card_meta_breaks(tables.battles(spark, root))
