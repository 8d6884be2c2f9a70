"""Battle-level summaries: matchmaking fairness, rollups, boat battles, towers.

All of them aggregate distinct battles by low-cardinality keys (arena, type,
mode); partial aggregation makes their shuffles tiny.  Exact percentiles use
``percentile_disc``, whose state is a map of distinct values (trophy gaps are
small integers), not a list of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from battlelake.plans.battles import distinct_battles, player_battles
from battlelake.sources import tables


def matchmaking_gap(battles: DataFrame) -> DataFrame:
    """Per (arena, type): trophy gaps between the two first players and the upset rate."""
    d = distinct_battles(battles, ["arena", "type", "team", "opponent"], (), ("startingTrophies", "crowns"))
    t0, o0 = F.get(F.col("team"), 0), F.get(F.col("opponent"), 0)
    rows = d.select(F.col("arena.id").alias("arena_id"), "type",
                    t0["startingTrophies"].alias("ts"), o0["startingTrophies"].alias("os"),
                    t0["crowns"].alias("tc"), o0["crowns"].alias("oc")).where(F.col("ts").isNotNull() & F.col("os").isNotNull())
    gap = F.abs(F.col("ts") - F.col("os"))
    upset = ((F.col("ts") < F.col("os")) & (F.col("tc") > F.col("oc"))) | ((F.col("os") < F.col("ts")) & (F.col("oc") > F.col("tc")))
    staged = rows.withColumn("gap", gap).withColumn("upset", F.when(upset, 1).otherwise(0))
    return staged.groupBy("arena_id", "type").agg(
        F.count(F.lit(1)).alias("n_battles"), F.avg("gap").alias("mean_gap"), F.max("gap").alias("max_gap"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)").cast("long").alias("p50_gap"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY gap)").cast("long").alias("p90_gap"),
        (F.sum("upset") / F.count(F.lit(1))).cast("double").alias("upset_rate"))


def battle_rollup(battles: DataFrame) -> DataFrame:
    """Distinct battles rolled up by type, game mode and arena, with subtotals and a grand total."""
    d = distinct_battles(battles, ["type", "gameMode", "arena", "team", "opponent"], (), ("tag", "crowns"))
    rows = player_battles(d, keep=["type", "gameMode", "arena"]).select(
        "type", F.col("gameMode.name").alias("game_mode"), F.col("arena.name").alias("arena"), "side", "pos",
        F.col("player.tag").alias("tag"), F.col("player.crowns").alias("crowns"))
    first = (F.col("side") == "team") & (F.col("pos") == 0)  # each battle counts by its first player
    rolled = rows.rollup("type", "game_mode", "arena").agg(
        F.grouping_id().alias("gid"), F.count_if(first).alias("n_battles"),
        F.count_distinct("tag").alias("n_players"), F.avg("crowns").alias("avg_crowns"))
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)).cast("int")
    return rolled.select("type", "game_mode", "arena", level.alias("level"), "n_battles", "n_players", "avg_crowns")


def boat_battle_summary(battles: DataFrame) -> DataFrame:
    """Per arena: boat battles, attacker wins, unknown outcomes and mean tower counters."""
    # all copies of a battle share its type, so the others need not be told apart
    d = distinct_battles(battles.where(F.col("type") == "boatRaid"), [
        "arena", "boatBattleSide", "boatBattleWon", "newTowersDestroyed", "prevTowersDestroyed", "remainingTowers"])
    side, won = F.col("boatBattleSide"), F.col("boatBattleWon")
    attacker_won = ((side == "attacker") & won) | ((side == "defender") & ~won)
    unknown = side.isNull() | won.isNull()
    return d.groupBy(F.col("arena.id").alias("arena_id")).agg(
        F.count(F.lit(1)).alias("n_battles"),
        F.sum(F.when(~unknown & attacker_won, 1).otherwise(0)).cast("long").alias("attacker_wins"),
        F.sum(F.when(unknown, 1).otherwise(0)).cast("long").alias("unknown"),
        F.avg("newTowersDestroyed").alias("mean_new_towers"), F.avg("prevTowersDestroyed").alias("mean_prev_towers"),
        F.avg("remainingTowers").alias("mean_remaining"))


def tower_damage_summary(battles: DataFrame) -> DataFrame:
    """Per arena: surviving princess towers, fallen king towers and three-crown finishes.

    Each battle is summarised inside its row (sums over its players and their
    towers) before one small aggregation by arena.
    """
    d = distinct_battles(battles, ["arena", "team", "opponent"], (), ("crowns", "kingTowerHitPoints", "princessTowersHitPoints"))
    players = F.concat(F.col("team"), F.col("opponent"))
    towers = F.flatten(F.transform(players, lambda p: F.coalesce(p["princessTowersHitPoints"], F.array().cast("array<bigint>"))))
    per_battle = d.select(
        F.col("arena.id").alias("arena_id"),
        F.size(players).alias("n_players"),
        F.size(towers).alias("towers_left"),
        F.size(F.filter(players, lambda p: p["kingTowerHitPoints"].isNull())).alias("kings_down"),
        F.aggregate(F.filter(towers, lambda t: t.isNotNull()), F.lit(0).cast("long"), lambda a, t: a + t).alias("hp_sum"),
        F.size(F.filter(towers, lambda t: t.isNotNull())).alias("hp_n"),
        F.exists(players, lambda p: p["crowns"] == 3).alias("three"))
    agg = per_battle.groupBy("arena_id").agg(
        F.sum("n_players").alias("n_player_battles"), F.sum("towers_left").alias("towers"),
        F.sum("kings_down").alias("kings"), F.sum("hp_sum").alias("hp_sum"), F.sum("hp_n").alias("hp_n"),
        F.count(F.lit(1)).alias("n_battles"), F.sum(F.when(F.col("three"), 1).otherwise(0)).alias("n_three"))
    return agg.select(
        "arena_id", F.col("n_player_battles").cast("long").alias("n_player_battles"),
        (F.col("towers") / F.col("n_player_battles")).cast("double").alias("mean_towers_left"),
        (F.col("kings") / F.col("n_player_battles")).cast("double").alias("king_down_rate"),
        F.when(F.col("hp_n") > 0, F.col("hp_sum") / F.col("hp_n")).cast("double").alias("mean_princess_hp"),
        (F.col("n_three") / F.col("n_battles")).cast("double").alias("three_crown_rate"))


def run_matchmaking_gap(spark: SparkSession, root: str) -> DataFrame:
    return matchmaking_gap(tables.battles(spark, root))


def run_battle_rollup(spark: SparkSession, root: str) -> DataFrame:
    return battle_rollup(tables.battles(spark, root))


def run_boat_battle_summary(spark: SparkSession, root: str) -> DataFrame:
    return boat_battle_summary(tables.battles(spark, root))


def run_tower_damage_summary(spark: SparkSession, root: str) -> DataFrame:
    return tower_damage_summary(tables.battles(spark, root))
