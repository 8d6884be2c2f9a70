"""Frequent card sets: every set of 2 to 4 card ids held together in enough decks.

Exact, level-wise Apriori on Spark.  Level 1 counts single cards; each deck
is reduced to its frequent cards, and equal decks become one row with their uses.  Level k forms, inside each deck's row, the
k-sets that extend one of the deck's frequent (k-1)-sets by a later card; these candidates are counted with
partial aggregation and the frequent ones become the next level's frontier.

A set is one number, whose digits are the places of its cards among the frequent cards.  So a candidate is
made, counted and looked up without arrays or texts.

The decks and each level's sets are written to the shared checkpoint folder,
so that a lost executor costs one level at most.

The frequent cards, and the frequent sets of one level, travel to the tasks as a list of numbers.
Its size is bounded independently of the data volume: every deck holds at
most C(m, k) k-sets (m = cards per deck), so at most C(m, k) / min_support
k-sets can reach the threshold (3,500 for m = 8, k = 4, 2%).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from battlelake.plans.battles import win_flag
from battlelake.plans.card_stats import player_decks
from battlelake.session import work_root, write_and_read
from battlelake.sources import tables


def _extend(sets: Column, places: Column, base: int) -> Column:
    """Every set extended by one later card of ``places``, as its next digit to ``base``."""
    return F.flatten(F.transform(sets, lambda s: F.transform(F.filter(places, lambda x: x > s % base), lambda x: s * base + x)))


def _cards(code: Column, size: int, items: list[int]) -> Column:
    """The ascending card ids of a set of ``size`` cards."""
    known, base = F.array(*[F.lit(item).cast("bigint") for item in items]), len(items)
    digits = [F.call_function("div", code, F.lit(base ** at).cast("bigint")) % base for at in reversed(range(size))]
    return F.array(*[F.get(known, digit.cast("int")) for digit in digits])


def frequent_card_sets(battles: DataFrame, min_support: float = 0.02, max_size: int = 4) -> DataFrame:
    """Card sets of 2..``max_size`` ids contained in at least ``min_support`` of all decks, with win rates."""
    decks = write_and_read(player_decks(battles).groupBy("deck").agg(F.count(F.lit(1)).alias("uses"), F.sum(win_flag()).alias("wins")), "decks")
    total = decks.agg(F.coalesce(F.sum("uses"), F.lit(0))).first()[0]
    threshold = min_support * total
    items = [row[0] for row in decks.select(F.explode("deck").alias("card_id"), "uses").groupBy("card_id").agg(F.sum("uses").alias("n"))
             .where(F.col("n") >= threshold).select("card_id").sort("card_id").collect()]
    base = max(len(items), 1)
    if base ** max_size >= 1 << 63:
        raise ValueError(f"sets of {max_size} out of {base} frequent cards are too many to number; raise min_support or lower max_size")
    known = F.array(*[F.lit(item).cast("bigint") for item in items]).cast("array<bigint>")
    places = F.array_sort(F.transform(F.array_intersect("deck", known), lambda card: F.array_position(known, card) - 1))
    current = write_and_read(
        decks.groupBy(places.alias("deck")).agg(F.sum("uses").alias("uses"), F.sum("wins").alias("wins")).where(F.size("deck") >= 2), "frequent-decks")
    current = current.withColumn("frontier", F.col("deck"))
    levels = []
    for size in range(2, max_size + 1):
        staged = current.select("deck", "uses", "wins", _extend(F.col("frontier"), F.col("deck"), base).alias("cands"))
        counted = staged.select(F.explode("cands").alias("code"), "uses", "wins").groupBy("code").agg(
            F.sum("uses").alias("n_decks"), F.sum("wins").alias("wins")).where(F.col("n_decks") >= threshold)
        level = write_and_read(counted, "frequent-sets")
        levels.append(level.select(_cards(F.col("code"), size, items or [0]).alias("cards"), "n_decks", "wins"))
        codes = [str(row[0]) for row in level.select("code").collect()]
        if not codes:
            break
        current = staged.withColumn("frontier", F.expr(f"filter(cands, code -> code in ({', '.join(codes)}))")).where(F.size("frontier") > 0)
    return reduce(DataFrame.unionByName, levels).select(
        "cards", F.size("cards").alias("size"), "n_decks", (F.col("n_decks") / total).cast("double").alias("support"),
        (F.col("wins") / F.col("n_decks")).cast("double").alias("win_rate"))


def run_frequent_card_sets(spark: SparkSession, root: str) -> DataFrame:
    work_root(spark)
    return frequent_card_sets(tables.battles(spark, root))
