"""Staging: battle records to flat card tables and the 50-column card-pair table.

The flagship, :func:`battle_card_table`, pairs the i-th team card with the
i-th opponent card of the same record.  Both card sequences are built inside
the record's row (nested ``transform``/``flatten``), zipped to the shorter
length and exploded once, so the plan is one scan, one projection and one
generator: no join, no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from battlelake.operators.keys import with_bucketed_dense_rank, with_hash_key
from battlelake.operators.reshape import (
    array_to_columns,
    drop_columns,
    explode_array,
    flatten_structs,
    select_columns,
)
from battlelake.schema import BATTLE_COLUMNS, CARD, PLAYER_COLUMNS, STAGED_COLUMNS, TEAM_CARD_COLUMNS, side_columns
from battlelake.sources import tables

# Player fields of a side, as functions of the player struct, in table order.
PLAYER_FIELDS = {
    "crowns": lambda p: p["crowns"],
    "kingTowerHitPoints": lambda p: p["kingTowerHitPoints"],
    "name": lambda p: p["name"],
    "startingTrophies": lambda p: p["startingTrophies"],
    "tag": lambda p: p["tag"],
    "trophyChange": lambda p: p["trophyChange"],
    "clan_badgeId": lambda p: p["clan"]["badgeId"],
    "clan_name": lambda p: p["clan"]["name"],
    "clan_tag": lambda p: p["clan"]["tag"],
    "princessTowersHitPoints_1": lambda p: F.get(p["princessTowersHitPoints"], 0),
    "princessTowersHitPoints_2": lambda p: F.get(p["princessTowersHitPoints"], 1),
}

CARD_FIELDS = {
    "cards_id": lambda c: c["id"],
    "cards_level": lambda c: c["level"],
    "cards_maxLevel": lambda c: c["maxLevel"],
    "cards_name": lambda c: c["name"],
    "cards_starLevel": lambda c: c["starLevel"],
    "cards_iconUrls_medium": lambda c: c["iconUrls"]["medium"],
}


def with_raw_file_name(battles: DataFrame) -> DataFrame:
    """Name the lineage column ``raw_file_name`` (from ``source_file`` when present)."""
    if "raw_file_name" in battles.columns:
        return battles
    return battles.withColumnRenamed("source_file", "raw_file_name")


def battle_fields(battles: DataFrame) -> list[Column]:
    """The 14 flattened battle-level columns of a battle record."""
    out = []
    for name in BATTLE_COLUMNS:
        if name.startswith(("gameMode_", "arena_")):
            parent, child = name.split("_", 1)
            out.append(F.col(parent).getField(child).alias(name))
        else:
            out.append(F.col(name))
    return out


def side_cards(side: str) -> Column:
    """A side's card sequence: each player's cards in order, players in array order (null cards add none)."""
    empty = F.array().cast(T.ArrayType(CARD))
    return F.flatten(F.transform(F.col(side), lambda p: F.coalesce(p["cards"], empty)))


def side_owners(side: str) -> Column:
    """For each card of :func:`side_cards`, the index of the player holding it."""
    return F.flatten(F.transform(F.col(side), lambda p, i: F.array_repeat(
        i, F.greatest(F.coalesce(F.size(p["cards"]), F.lit(0)), F.lit(0)))))


def _paired(src: DataFrame, keep: list) -> DataFrame:
    """Records with their card pairs, one row per pair: ``pair`` = (ti, tc, oi, oc) and ``pos``.

    Both sequences are computed once per record in a projection; the generator
    then only slices and zips them.  Higher-order functions are evaluated
    outside code generation, so keeping their lambdas trivial (field access,
    index repetition) is what makes this fast.
    """
    seqs = src.select(*keep, "team", "opponent",
                      side_cards("team").alias("_tc"), side_owners("team").alias("_ti"),
                      side_cards("opponent").alias("_oc"), side_owners("opponent").alias("_oi"))
    n = F.greatest(F.least(F.size("_tc"), F.size("_oc")), F.lit(0))  # the size of null is -1 without ANSI mode
    pairs = F.arrays_zip(F.slice("_ti", 1, n).alias("ti"), F.slice("_tc", 1, n).alias("tc"),
                         F.slice("_oi", 1, n).alias("oi"), F.slice("_oc", 1, n).alias("oc"))
    carried = [c for c in seqs.columns if not c.startswith("_")]
    return seqs.select(*carried, F.posexplode(pairs).alias("pos", "pair"))


def _side_columns(side: str, index: str, card: str) -> list[Column]:
    player = F.get(F.col(side), F.col(f"pair.{index}"))
    return ([fn(player).alias(f"{side}_{n}") for n, fn in PLAYER_FIELDS.items()]
            + [fn(F.col(f"pair.{card}")).alias(f"{side}_{n}") for n, fn in CARD_FIELDS.items()])


def battle_card_table(battles: DataFrame) -> DataFrame:
    """One row per position-paired team and opponent card of every record.

    For each record the i-th team card meets the i-th opponent card, for i
    below the shorter sequence; a record with an empty or null side gives no
    rows.  Every record counts, repeats included.  Columns are
    ``STAGED_COLUMNS``, with ``hash_id`` the MD5 of file URI and battle time
    (computed once per record, before the explode).
    """
    src = with_raw_file_name(battles)
    keep = [*battle_fields(src), F.col("raw_file_name"), F.md5(F.concat("raw_file_name", "battleTime")).alias("hash_id")]
    paired = _paired(src, keep)
    return paired.select(*BATTLE_COLUMNS, *_side_columns("team", "ti", "tc"), "raw_file_name", "hash_id",
                         *_side_columns("opponent", "oi", "oc"))


def _explode_players(battles: DataFrame, side: str, other: str) -> DataFrame:
    flat = flatten_structs(with_raw_file_name(battles))
    kept = select_columns(flat, BATTLE_COLUMNS + ["raw_file_name", side])
    return flatten_structs(explode_array(kept, side))


def explode_side(battles: DataFrame, side: str) -> DataFrame:
    """One row per player of ``side`` ('team' or 'opponent'), player fields flattened.

    Records whose side is null or empty give none; a null player still gives a
    row with null fields.  The player's cards are left out.
    """
    other = "opponent" if side == "team" else "team"
    players = _explode_players(battles, side, other)
    cols = [f"{side}_{c}" for c in ("crowns", "kingTowerHitPoints", "name", "princessTowersHitPoints",
                                     "startingTrophies", "tag", "trophyChange", "clan_badgeId", "clan_name", "clan_tag")]
    return select_columns(players, BATTLE_COLUMNS + ["raw_file_name"] + cols)


def explode_side_cards(battles: DataFrame, side: str) -> DataFrame:
    """One row per card of each player of ``side``, with the first two tower values split out.

    Players with null or empty cards give none.  The card stays one struct
    column named ``<side>_cards``.
    """
    other = "opponent" if side == "team" else "team"
    players = _explode_players(battles, side, other)
    player_cols = [f"{side}_{c}" for c in ("crowns", "kingTowerHitPoints", "name", "princessTowersHitPoints",
                                            "startingTrophies", "tag", "trophyChange", "clan_badgeId", "clan_name", "clan_tag")]
    keep = BATTLE_COLUMNS + player_cols + ["raw_file_name"]
    towers = array_to_columns(players, f"{side}_princessTowersHitPoints", 2)
    return explode_array(towers, f"{side}_cards",
                         keep=keep + [f"{side}_princessTowersHitPoints_1", f"{side}_princessTowersHitPoints_2"])


def side_card_table(battles: DataFrame, side: str) -> DataFrame:
    """One row per card of ``side`` with battle, player and card fields flattened (32 columns)."""
    cards = flatten_structs(explode_side_cards(battles, side))
    return select_columns(cards, BATTLE_COLUMNS + side_columns(side) + ["raw_file_name"])


def team_card_table(battles: DataFrame) -> DataFrame:
    """One row per team card: battle fields, the owning team player's fields, the source file."""
    return side_card_table(battles, "team").select(*TEAM_CARD_COLUMNS)


def opponent_card_table(battles: DataFrame) -> DataFrame:
    """One row per opponent card with only the 17 ``opponent_*`` columns (the staged table's right half)."""
    return select_columns(side_card_table(battles, "opponent"), side_columns("opponent"))


def flattened_battles(battles: DataFrame) -> DataFrame:
    """Battle records with structs replaced by leaves; the two player arrays left out."""
    return drop_columns(flatten_structs(battles), ["team", "opponent"])


def selected_battle_columns(battles: DataFrame) -> DataFrame:
    """The 14 battle columns and the source file of flattened records, in staged order."""
    return select_columns(flatten_structs(battles), BATTLE_COLUMNS + ["source_file"])


def dropped_battle_columns(battles: DataFrame) -> DataFrame:
    """Flattened records without the player arrays and file time (absent helper names ignored)."""
    return drop_columns(flatten_structs(battles), ["team", "opponent", "file_time", "team_index", "opponent_index"])


def tower_columns(battles: DataFrame) -> DataFrame:
    """One row per player of either side with its first two princess tower values."""
    src = with_raw_file_name(battles)
    entries = F.concat(
        F.transform(F.coalesce(F.col("team"), F.array()), lambda p: F.struct(F.lit("team").alias("side"), p.alias("p"))),
        F.transform(F.coalesce(F.col("opponent"), F.array()), lambda p: F.struct(F.lit("opponent").alias("side"), p.alias("p"))),
    )
    players = src.select("raw_file_name", "battleTime", F.explode(entries).alias("e"))
    with_towers = players.select("raw_file_name", "battleTime", F.col("e.side").alias("side"),
                                 F.col("e.p.tag").alias("tag"), F.col("e.p.princessTowersHitPoints").alias("towers"))
    return array_to_columns(with_towers, "towers", 2, ["princessTowersHitPoints_1", "princessTowersHitPoints_2"]).drop("towers")


def battle_hashes(battles: DataFrame) -> DataFrame:
    """File URI, battle time and battle hash of every record."""
    return with_hash_key(with_raw_file_name(battles).select("raw_file_name", "battleTime"))


def file_battle_rank(battles: DataFrame) -> DataFrame:
    """Dense rank of battle time among the records of each source file (nulls first).

    One file may hold a large share of all records, so the rank is computed
    per (file, battle hour) over distinct times: the text's first 11
    characters (``yyyyMMddTHH``) never decrease along text order.
    """
    src = with_raw_file_name(battles).select("raw_file_name", "battleTime")
    return with_bucketed_dense_rank(src, "file_battle_id", "raw_file_name", "battleTime",
                                    lambda t: F.substring(t, 1, 11))


def team_card_positions(battles: DataFrame) -> DataFrame:
    """Team card rows numbered from 0 within their own record's card sequence.

    The position comes from the generator itself, so it never depends on
    partitioning and repeated records each number from 0.
    """
    src = with_raw_file_name(battles)
    seqs = src.select("raw_file_name", "battleTime", "team", side_cards("team").alias("_tc"), side_owners("team").alias("_ti"))
    exploded = seqs.select("raw_file_name", "battleTime", "team",
                           F.posexplode(F.arrays_zip(F.col("_ti").alias("ti"), F.col("_tc").alias("tc"))).alias("row_index", "e"))
    return exploded.select("raw_file_name", "battleTime", F.get(F.col("team"), F.col("e.ti"))["tag"].alias("team_tag"),
                           F.col("e.tc.id").alias("team_cards_id"), F.col("row_index").cast("long").alias("row_index"))


def paired_cards(battles: DataFrame) -> DataFrame:
    """Team and opponent cards of the same record paired by position (in-row zip, no join)."""
    src = with_raw_file_name(battles)
    paired = _paired(src, ["raw_file_name", "battleTime"])
    return paired.select("raw_file_name", "battleTime", F.col("pos").cast("long").alias("pos"),
                         F.get(F.col("team"), F.col("pair.ti"))["tag"].alias("team_tag"), F.col("pair.tc.id").alias("team_card_id"),
                         F.get(F.col("opponent"), F.col("pair.oi"))["tag"].alias("opponent_tag"),
                         F.col("pair.oc.id").alias("opponent_card_id"))


def run_battle_card_table(spark: SparkSession, root: str) -> DataFrame:
    """The staged card-pair table over the ``battles`` table under ``root``."""
    return battle_card_table(tables.battles(spark, root))


def run_team_card_table(spark: SparkSession, root: str) -> DataFrame:
    return team_card_table(tables.battles(spark, root))


def run_opponent_card_table(spark: SparkSession, root: str) -> DataFrame:
    return opponent_card_table(tables.battles(spark, root))


def run_explode_team(spark: SparkSession, root: str) -> DataFrame:
    return explode_side(tables.battles(spark, root), "team")


def run_explode_opponent(spark: SparkSession, root: str) -> DataFrame:
    return explode_side(tables.battles(spark, root), "opponent")


def run_explode_team_cards(spark: SparkSession, root: str) -> DataFrame:
    return explode_side_cards(tables.battles(spark, root), "team")


def run_explode_opponent_cards(spark: SparkSession, root: str) -> DataFrame:
    return explode_side_cards(tables.battles(spark, root), "opponent")


def run_flatten_structs(spark: SparkSession, root: str) -> DataFrame:
    return flattened_battles(tables.battles(spark, root))


def run_select_columns(spark: SparkSession, root: str) -> DataFrame:
    return selected_battle_columns(tables.battles(spark, root))


def run_drop_columns(spark: SparkSession, root: str) -> DataFrame:
    return dropped_battle_columns(tables.battles(spark, root))


def run_array_to_columns(spark: SparkSession, root: str) -> DataFrame:
    return tower_columns(tables.battles(spark, root))


def run_battle_hash_id(spark: SparkSession, root: str) -> DataFrame:
    return battle_hashes(tables.battles(spark, root))


def run_file_battle_rank(spark: SparkSession, root: str) -> DataFrame:
    return file_battle_rank(tables.battles(spark, root))


def run_row_index(spark: SparkSession, root: str) -> DataFrame:
    return team_card_positions(tables.battles(spark, root))


def run_positional_join(spark: SparkSession, root: str) -> DataFrame:
    return paired_cards(tables.battles(spark, root))
