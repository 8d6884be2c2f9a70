"""Distinct battles, player-battles and decks: the base of every analytic.

A battle is seen several times: in each later fetch of the owner's log, in the
opponent's log with the sides swapped, and as exactly repeated rows.  All
copies share one ``battle_key`` (battle time plus the sorted tags of every
player), and they agree on every player's fields, so one copy stands for the
battle.  :func:`distinct_battles` keeps the earliest-landed copy per key.

Scale: the dedup shuffles on ``battle_key``, a high-cardinality key whose
groups hold only a battle's few copies, so no task receives a hot player's
whole history.  Callers pass ``columns`` to carry only the fields they need
through that shuffle; per-player aggregations downstream use partial
(map-side) aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from battlelake.functions.battle import (
    battle_key,
    compact_time,
    deck_ids,
    first_crowns,
    is_compact_time,
    non_empty,
    outcome,
    utc_day,
)
from battlelake.session import scratch_path, use_utc
from battlelake.sources import tables

BATTLE_LEVEL = ["battleTime", "type", "deckSelection", "isHostedMatch", "isLadderTournament", "boatBattleSide",
                "boatBattleWon", "newTowersDestroyed", "prevTowersDestroyed", "remainingTowers", "gameMode", "arena"]


def keyed_battles(battles: DataFrame) -> DataFrame:
    """Records with a compact battle time and two non-empty sides, with their key, instant and UTC day."""
    return (battles
            .where(is_compact_time(F.col("battleTime")) & non_empty(F.col("team")) & non_empty(F.col("opponent")))
            .withColumn("battle_key", battle_key())
            .withColumn("battle_time", compact_time(F.col("battleTime")))
            .withColumn("day", utc_day(F.col("battleTime"))))


# Card fields that analytics read; icon URLs and names stay behind, which
# keeps most of each record's bytes out of the dedup shuffle.
ANALYTIC_CARD_FIELDS = ("id", "level", "maxLevel")
PLAYER_FIELDS = ("clan", "crowns", "kingTowerHitPoints", "name", "princessTowersHitPoints", "startingTrophies", "tag",
                 "trophyChange")


def slim_side(side: str, card_fields: Sequence[str] = ANALYTIC_CARD_FIELDS,
              player_fields: Sequence[str] = PLAYER_FIELDS) -> Column:
    """A side's players with only ``player_fields``, and their cards reduced to ``card_fields`` (none: no cards)."""
    def player(p):
        cards = [F.transform(p["cards"], lambda c: F.struct(*[c[f].alias(f) for f in card_fields])).alias("cards")] if card_fields else []
        return F.when(p.isNotNull(), F.struct(*cards, *[p[f].alias(f) for f in player_fields]))
    return F.transform(F.col(side), player)


def missing_fields() -> Column:
    """Which battle-level fields a record lacks, as a number that is 0 for a full record."""
    flags = [F.col(c).isNull().cast("int") * (1 << bit) for bit, c in enumerate(reversed(BATTLE_LEVEL))]
    return reduce(lambda a, b: a + b, flags)


def distinct_battles(battles: DataFrame, columns: Sequence[str] | None = None,
                     card_fields: Sequence[str] | None = ANALYTIC_CARD_FIELDS,
                     player_fields: Sequence[str] = PLAYER_FIELDS) -> DataFrame:
    """One row per ``battle_key`` among keyed records: the copy that landed first.

    Only ``columns`` (default: all) travel through the dedup shuffle beside the
    key, time and day.  Players keep only ``player_fields`` and their cards only
    ``card_fields`` (empty: no cards; ``None``: whole players).  Of copies in the
    same file, the one that lacks the fewest fields, counted from the first
    field on, stands for the battle.  A table written by
    :func:`stage_distinct_battles` (it has ``battle_key``) is passed through
    with only ``columns`` selected.
    """
    staged = "battle_key" in battles.columns
    source = battles if staged else keyed_battles(battles)
    wanted = list(columns) if columns is not None else [c for c in source.columns if c != "battle_key"]
    wanted += [c for c in ("battle_time", "day") if c not in wanted]
    if staged:
        return source.select("battle_key", *wanted)
    order = F.struct(F.col("file_time"), F.col("source_file"), missing_fields().alias("missing"))
    keyed = source.withColumn("order", order)
    if card_fields is not None:
        keyed = keyed.withColumns({side: slim_side(side, card_fields, player_fields) for side in ("team", "opponent") if side in wanted})
    # dealt out before they are sorted, so that no task sorts a whole input file
    return (keyed.select("battle_key", "order", *wanted).repartition("battle_key").groupBy("battle_key")
            .agg(F.min_by(F.struct(*wanted), "order").alias("b"))
            .select("battle_key", "b.*"))


def stage_distinct_battles(battles: DataFrame, out: str) -> str:
    """Write the distinct battles of ``battles`` as Parquet under ``out``, partitioned by UTC battle day.

    Every analytic over distinct battles accepts the written table in place of
    raw records.  Reading it skips the dedup shuffle and the card icon URLs and
    names, which are most of a record's bytes and which Parquet cannot prune
    through the nested player and card arrays.  Each run replaces ``out`` whole,
    so stage the whole window of records that analytics should see.
    """
    distinct = distinct_battles(battles, [*BATTLE_LEVEL, "team", "opponent"])
    distinct.write.mode("overwrite").partitionBy("day").parquet(out)
    return out


def _side_entries(side: str, own: Column, other: Column) -> Column:
    result = outcome(own, other)
    return F.transform(F.col(side), lambda p, i: F.struct(
        F.lit(side).alias("side"), i.alias("pos"), p.alias("player"), result.alias("result")))


def player_battles(distinct: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per player of a distinct battle, with its side's result.

    Columns: battle_key, battle_time, day, ``keep``..., side, pos, player
    (the player struct), result ('win', 'draw', 'loss', or null when crowns
    are unknown).  A side wins when its first player's crowns exceed the other
    side's.
    """
    team_crowns, opp_crowns = first_crowns("team"), first_crowns("opponent")
    entries = F.concat(_side_entries("team", team_crowns, opp_crowns),
                       _side_entries("opponent", opp_crowns, team_crowns))
    base = ["battle_key", "battle_time", "day", *keep]
    return (distinct.select(*base, F.explode(entries).alias("e"))
            .select(*base, "e.side", "e.pos", "e.player", "e.result"))


def decks(player_rows: DataFrame) -> DataFrame:
    """Player-battles with non-empty cards, with ``deck``: their ascending distinct card ids."""
    return (player_rows.where(non_empty(F.col("player.cards")))
            .withColumn("deck", deck_ids(F.col("player.cards"))))


def deck_cards(deck_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (deck, distinct card id): a card counts once per deck."""
    return deck_rows.select(*keep, F.explode("deck").alias("card_id"))


def win_flag(result: str = "result") -> Column:
    return F.when(F.col(result) == "win", 1).otherwise(0)


def draw_flag(result: str = "result") -> Column:
    return F.when(F.col(result) == "draw", 1).otherwise(0)


def loss_flag(result: str = "result") -> Column:
    return F.when(F.col(result) == "loss", 1).otherwise(0)


def run_distinct_battle_table(spark: SparkSession, root: str) -> DataFrame:
    """Stage the distinct battles of the table under ``root`` and read them back."""
    use_utc(spark)
    return spark.read.parquet(stage_distinct_battles(tables.battles(spark, root), scratch_path(spark, "distinct-battles")))
