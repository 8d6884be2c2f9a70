"""Declared schema of battle-log records and the column lists of staged tables.

Field names keep the source API's camelCase.  Inside a record, struct fields
are in alphabetical order, which is how the API's JSON is usually inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

CARD = T.StructType([
    T.StructField("iconUrls", T.StructType([T.StructField("medium", T.StringType())])),
    T.StructField("id", T.LongType()),
    T.StructField("level", T.LongType()),
    T.StructField("maxLevel", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("starLevel", T.LongType()),
])

CLAN = T.StructType([
    T.StructField("badgeId", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("tag", T.StringType()),
])

PLAYER = T.StructType([
    T.StructField("cards", T.ArrayType(CARD)),
    T.StructField("clan", CLAN),
    T.StructField("crowns", T.LongType()),
    T.StructField("kingTowerHitPoints", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("princessTowersHitPoints", T.ArrayType(T.LongType())),
    T.StructField("startingTrophies", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("trophyChange", T.LongType()),
])

ID_NAME = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])

# The fields of one battle record, in the order of the staged battles table.
BATTLE = T.StructType([
    T.StructField("battleTime", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("deckSelection", T.StringType()),
    T.StructField("isHostedMatch", T.BooleanType()),
    T.StructField("isLadderTournament", T.BooleanType()),
    T.StructField("boatBattleSide", T.StringType()),
    T.StructField("boatBattleWon", T.BooleanType()),
    T.StructField("newTowersDestroyed", T.LongType()),
    T.StructField("prevTowersDestroyed", T.LongType()),
    T.StructField("remainingTowers", T.LongType()),
    T.StructField("gameMode", ID_NAME),
    T.StructField("arena", ID_NAME),
    T.StructField("team", T.ArrayType(PLAYER)),
    T.StructField("opponent", T.ArrayType(PLAYER)),
])

# The 14 battle-level columns of the staged table, flattened.
BATTLE_COLUMNS = [
    "battleTime", "boatBattleSide", "boatBattleWon", "deckSelection", "isHostedMatch",
    "isLadderTournament", "newTowersDestroyed", "prevTowersDestroyed", "remainingTowers", "type",
    "gameMode_id", "gameMode_name", "arena_id", "arena_name",
]

# Player fields kept per side, without the side prefix, in staged-table order.
PLAYER_COLUMNS = [
    "crowns", "kingTowerHitPoints", "name", "startingTrophies", "tag", "trophyChange",
    "clan_badgeId", "clan_name", "clan_tag", "princessTowersHitPoints_1", "princessTowersHitPoints_2",
]

# Card fields kept per side, without the side prefix.
CARD_COLUMNS = ["cards_id", "cards_level", "cards_maxLevel", "cards_name", "cards_starLevel", "cards_iconUrls_medium"]

SIDES = ("team", "opponent")


def side_columns(side: str) -> list[str]:
    """The 17 per-side columns of the staged table for ``side``."""
    return [f"{side}_{c}" for c in PLAYER_COLUMNS + CARD_COLUMNS]


# Column order of the one-row-per-team-card table (32 columns).
TEAM_CARD_COLUMNS = BATTLE_COLUMNS + side_columns("team") + ["raw_file_name"]

# Column order of the staged card-pair table (50 columns).
STAGED_COLUMNS = BATTLE_COLUMNS + side_columns("team") + ["raw_file_name", "hash_id"] + side_columns("opponent")


def battle_ddl() -> str:
    """The declared battle schema as a DDL field list, for ``spark.read.schema``."""
    return BATTLE.toDDL()
