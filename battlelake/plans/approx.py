"""Approximate statistics with stated error bounds.

* distinct counts: HyperLogLog++ (``approx_count_distinct``) with a relative
  standard deviation well inside the stated bound;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``) with accuracy
  1/1000 of the rank;
* heavy hitters: mergeable Misra-Gries summaries with ``k`` counters per
  task, merged by summing, so every count is an underestimate by at most N/k;
* usage rates: a seeded Bernoulli sample of records, grown until it holds
  enough decks.

Each sketch holds bounded state per group or task, independent of the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from battlelake.functions.battle import deck_ids, is_compact_time, non_empty, utc_day
from battlelake.plans.battles import distinct_battles, player_battles
from battlelake.sources import tables

# Relative standard deviation of the HyperLogLog++ sketches: 0.5% keeps a 2%
# bound at four standard deviations.
DISTINCT_RSD = 0.005
QUANTILE_ACCURACY = 1000


def approx_distinct_players(battles: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC day: approximate number of distinct player tags who played."""
    src = battles.where(is_compact_time(F.col("battleTime")))
    players = F.concat(F.coalesce(F.col("team"), F.array()), F.coalesce(F.col("opponent"), F.array()))
    tags = src.select(utc_day(F.col("battleTime")).alias("day"), F.explode(players).alias("p")).select("day", F.col("p.tag").alias("tag"))
    return tags.groupBy("day").agg(F.approx_count_distinct("tag", rsd).cast("double").alias("approx_players"))


def approx_distinct_decks(battles: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per arena: approximate number of distinct decks (sets of card ids) played."""
    src = battles.where(F.col("battleTime").isNotNull())
    players = F.concat(F.coalesce(F.col("team"), F.array()), F.coalesce(F.col("opponent"), F.array()))
    decks = (src.select(F.col("arena.id").alias("arena_id"), F.explode(players).alias("p"))
             .where(non_empty(F.col("p.cards")))
             .select("arena_id", F.array_join(deck_ids(F.col("p.cards")), ",").alias("deck")))
    return decks.groupBy("arena_id").agg(F.approx_count_distinct("deck", rsd).cast("double").alias("approx_decks"))


def approx_trophy_quantiles(battles: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per arena: exact count and approximate 10th, 50th and 90th percentiles of starting trophies."""
    d = distinct_battles(battles, ["arena", "team", "opponent"], (), ("crowns", "startingTrophies"))
    rows = (player_battles(d, keep=["arena"])
            .select(F.col("arena.id").alias("arena_id"), F.col("player.startingTrophies").alias("t"))
            .where(F.col("t").isNotNull()))
    q = F.percentile_approx("t", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("arena_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "arena_id", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def _misra_gries(k: int):
    """Per-task Misra-Gries summary of tag counts, fed batch by batch (counts are merged exactly, then trimmed)."""
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf["tag"].value_counts(dropna=False)
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        yield pd.DataFrame({"tag": summary.index.astype(object), "approx_count": summary.values.astype("int64")})
    return summarise


HEAVY_SCHEMA = T.StructType([T.StructField("tag", T.StringType()), T.StructField("approx_count", T.LongType())])


def approx_heavy_players(battles: DataFrame, share: float = 0.005, error: float = 0.001) -> DataFrame:
    """Tags holding at least ``share`` of all player entries, counts underestimated by at most ``error`` x N.

    Each task keeps at most ``k = ceil(1 / error)`` counters; summing the task
    summaries keeps the total underestimate within N/k.  Tags below
    ``share - error`` of N can never pass the final filter.
    """
    import math

    k = math.ceil(1 / error)
    players = F.concat(F.coalesce(F.col("team"), F.array()), F.coalesce(F.col("opponent"), F.array()))
    tags = battles.select(F.explode(players).alias("p")).select(F.col("p.tag").alias("tag"))
    total = tags.agg(F.count(F.lit(1))).scalar()
    summaries = tags.mapInPandas(_misra_gries(k), HEAVY_SCHEMA)
    merged = summaries.groupBy("tag").agg(F.sum("approx_count").cast("long").alias("approx_count"))
    return merged.where(F.col("approx_count") >= (share - error) * total)


def approx_card_usage_sample(battles: DataFrame, fraction: float = 0.01, min_decks: int = 20_000, seed: int = 7) -> DataFrame:
    """Card usage rates estimated from a Bernoulli sample of records holding at least ``min_decks`` decks.

    The fraction doubles until the sample is large enough (or reaches 1), each
    try costing one count over the sample only.
    """
    players = F.concat(F.coalesce(F.col("team"), F.array()), F.coalesce(F.col("opponent"), F.array()))
    while True:
        sample = battles.sample(withReplacement=False, fraction=min(fraction, 1.0), seed=seed)
        decks = (sample.select(F.explode(players).alias("p")).where(non_empty(F.col("p.cards")))
                 .select(deck_ids(F.col("p.cards")).alias("deck")))
        if fraction >= 1.0 or decks.count() >= min_decks:
            break
        fraction *= 2
    n = decks.agg(F.count(F.lit(1))).scalar()
    return (decks.select(F.explode("deck").alias("card_id")).groupBy("card_id")
            .agg((F.count(F.lit(1)) / n).cast("double").alias("est_rate")))


def run_approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_players(tables.battles(spark, root))


def run_approx_distinct_decks(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_decks(tables.battles(spark, root))


def run_approx_trophy_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_trophy_quantiles(tables.battles(spark, root))


def run_approx_heavy_players(spark: SparkSession, root: str) -> DataFrame:
    return approx_heavy_players(tables.battles(spark, root))


def run_approx_card_usage_sample(spark: SparkSession, root: str) -> DataFrame:
    return approx_card_usage_sample(tables.battles(spark, root))
