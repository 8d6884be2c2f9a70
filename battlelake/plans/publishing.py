"""Publish battles without revealing who played."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from battlelake.functions.battle import deck_ids, non_empty, side_tags
from battlelake.plans.battles import distinct_battles
from battlelake.session import scratch_path, use_utc
from battlelake.sources import tables


def pseudonyms(texts: Column, key: str) -> Column:
    """The HMAC-SHA-256 of each text in an array, as lowercase hex.

    The key travels inside the function: as a literal of the plan it would show in logs and explained queries.
    """
    secret = key.encode()

    @F.pandas_udf("array<string>")
    def named(batch: pd.Series) -> pd.Series:
        return batch.map(lambda row: [hmac.digest(secret, text.encode(), "sha256").hex() if text is not None else None for text in row])

    return named(texts)


def public_battles(battles: DataFrame, key: str) -> DataFrame:
    """One row per player of a distinct battle under pseudonyms, which stay the same for as long as ``key`` does.

    Only the day of a battle remains of its time, and of its players their crowns and cards.  Side 1 is that of the
    smallest pseudonym, so it doesn't tell whose log a battle came from.  Players without a tag are left out.
    """
    distinct = distinct_battles(battles, ["type", "arena", "team", "opponent"], ("id",), ("tag", "crowns"))
    named = distinct.withColumn("ids", pseudonyms(F.concat(F.array("battle_key"), side_tags("team"), side_tags("opponent")), key))
    n_team = F.size("team")
    ids = {"team": F.slice("ids", F.lit(2), n_team), "opponent": F.slice("ids", n_team + 2, F.size("opponent"))}
    first = F.array_min(F.slice("ids", F.lit(2), F.size("ids")))

    def side(name: str) -> Column:
        number = F.when(F.array_contains(ids[name], first), 1).otherwise(2)
        return F.zip_with(ids[name], F.col(name), lambda player, own: F.struct(
            player.alias("player_id"), number.alias("side"), own["crowns"].alias("crowns"), F.when(non_empty(own["cards"]), deck_ids(own["cards"])).alias("deck")))

    players = named.select(F.get("ids", F.lit(0)).alias("battle_id"), "day", "type", F.col("arena.id").alias("arena_id"), F.explode(F.concat(side("team"), side("opponent"))).alias("player"))
    return players.where("player.player_id is not null").select("battle_id", "player.player_id", "day", "type", "arena_id", "player.side", "player.crowns", "player.deck")


def publish_battles(battles: DataFrame, key: str, out: str) -> None:
    """Write the public table to the new folder ``out``, sorted by pseudonym so that its order says nothing either."""
    public_battles(battles, key).sort("battle_id", "player_id").write.parquet(out)


def run_public_battle_export(spark: SparkSession, root: str, key: str = "demo") -> DataFrame:
    """Publish the battles under ``root`` and read them back; a release passes a secret key of its own."""
    use_utc(spark)
    out = scratch_path(spark, "public-battles")
    publish_battles(tables.battles(spark, root), key, out)
    return spark.read.parquet(out)
