"""Who takes part: players coming back week by week, clans meeting each other, and how complete the collected logs are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from battlelake.functions.battle import first_crowns, utc_hour
from battlelake.plans.battles import distinct_battles, keyed_battles
from battlelake.sources import tables


def _tags(*sides: str) -> Column:
    return F.transform(F.concat(*sides), lambda p: p["tag"])


def player_retention_weekly(battles: DataFrame) -> DataFrame:
    """Per cohort (players first seen in a week) and number of weeks later: how many of them play then.

    Copies of a battle fall in the same week, so each player's set of weeks needs no dedup of battles.
    """
    week = F.trunc("day", "week").alias("week")
    players = (keyed_battles(battles).select(week, F.explode(_tags("team", "opponent")).alias("tag"))
               .groupBy("tag").agg(F.collect_set("week").alias("weeks")))
    # one row per pair of weeks from here on; players without a tag only tell the latest week
    active = (players.select("tag", F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", "week").agg(F.count("tag").alias("n_active"))
              .withColumn("latest", F.max("week").over(Window.partitionBy())).where("n_active > 0"))
    cohorts = active.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "n_active"))).alias("active"), F.max("latest").alias("latest"))
    weeks = F.sequence("cohort_week", "latest", F.expr("interval 7 days"))
    size, n_active = F.col("active")[F.col("cohort_week")], F.coalesce(F.try_element_at("active", F.col("week")), F.lit(0))
    return cohorts.select("cohort_week", "active", F.posexplode(weeks).alias("weeks_later", "week")).select(
        "cohort_week", "weeks_later", size.alias("cohort_size"), n_active.cast("long").alias("n_active"),
        (n_active / size).alias("retention"))


def clan_war_summary(battles: DataFrame) -> DataFrame:
    """Per week and clan: battles of its members against other clans, wins, and members taking part.

    A battle with members of a clan on both sides doesn't count for that clan.
    """
    d = distinct_battles(battles, ["team", "opponent"], (), ("clan", "crowns", "tag"))

    def clans(side: str) -> Column:
        tags = F.transform(side, lambda p: p["clan"]["tag"])
        return F.array_distinct(F.filter(tags, lambda t: t.isNotNull()))

    def entries(side: str, other: str) -> Column:
        rivals = clans(other)
        facing = F.when(F.size(rivals) > 0, F.array_except(clans(side), rivals)).otherwise(F.array())
        won = F.coalesce(first_crowns(side) > first_crowns(other), F.lit(False))
        return F.transform(facing, lambda clan: F.struct(clan.alias("clan_tag"), won.alias("won"), F.transform(
            F.filter(side, lambda p: p["clan"]["tag"] == clan), lambda p: p["tag"]).alias("members")))

    met = d.select(F.trunc("day", "week").alias("week_start"), F.explode(F.concat(entries("team", "opponent"), entries("opponent", "team"))).alias("e"))
    members = met.select("week_start", "e.clan_tag", "e.won", F.posexplode("e.members").alias("place", "tag"))
    first = F.col("place") == 0  # a battle counts once, by the clan's first player in it
    return members.groupBy("week_start", "clan_tag").agg(
        F.count_if(first).alias("n_battles"), F.count_if(first & F.col("won")).alias("n_wins"), F.count_distinct("tag").alias("n_members")).select(
        "week_start", "clan_tag", "n_battles", "n_wins", (F.col("n_wins") / F.col("n_battles")).alias("win_rate"), "n_members")


def log_coverage_by_player(battles: DataFrame) -> DataFrame:
    """Per player with a log of their own: the share of their known battles in its span that it holds.

    A player's battles are counted by hour first, so that a hot player's history is never one group.
    Only the hours in which the log begins and ends need their battles told apart.
    """
    seen = (keyed_battles(battles)
            .select("battle_key", "battle_time", F.get("team", F.lit(0))["tag"].alias("owner"), F.explode(_tags("team", "opponent")).alias("tag"))
            .where("tag is not null").groupBy("tag", "battle_key", "battle_time")
            .agg(F.max(F.coalesce(F.col("tag") == F.col("owner"), F.lit(False))).alias("logged")))
    own = F.when(F.col("logged"), F.col("battle_time"))
    hours = seen.groupBy("tag", utc_hour("battle_time").alias("hour")).agg(
        F.min(own).alias("first"), F.max(own).alias("last"), F.count_if("logged").alias("n_logged"), F.collect_list("battle_time").alias("times"))
    started, open_still = (lambda t: t >= F.col("first")), (lambda t: t <= F.col("last"))
    hour = F.struct("hour", F.size("times").alias("all"), F.size(F.filter("times", started)).alias("from_first"),
                    F.size(F.filter("times", open_still)).alias("to_last"),
                    F.size(F.filter("times", lambda t: started(t) & open_still(t))).alias("between"))
    logs = hours.select("tag", "first", "last", "n_logged", hour.alias("counts")).groupBy("tag").agg(
        F.min("first").alias("first_battle"), F.max("last").alias("last_battle"), F.sum("n_logged").alias("n_logged"),
        F.collect_list("counts").alias("hours")).where("first_battle is not null")
    begin, end = utc_hour("first_battle"), utc_hour("last_battle")

    def known(h: Column) -> Column:
        return (F.when((h["hour"] == begin) & (h["hour"] == end), h["between"]).when(h["hour"] == begin, h["from_first"])
                .when(h["hour"] == end, h["to_last"]).when((h["hour"] > begin) & (h["hour"] < end), h["all"]).otherwise(0))

    n_known = F.aggregate("hours", F.lit(0).cast("long"), lambda total, h: total + known(h))
    return logs.select("tag", "first_battle", "last_battle", n_known.alias("n_known"), "n_logged").withColumn(
        "coverage", F.col("n_logged") / F.col("n_known"))


def run_player_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    return player_retention_weekly(tables.battles(spark, root))


def run_clan_war_summary(spark: SparkSession, root: str) -> DataFrame:
    return clan_war_summary(tables.battles(spark, root))


def run_log_coverage_by_player(spark: SparkSession, root: str) -> DataFrame:
    return log_coverage_by_player(tables.battles(spark, root))
