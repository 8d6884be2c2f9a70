"""Every player's battle history, laid out so that one player or one period is found in few files.

The rows are sorted along a curve that winds through players and time together, and cut into files of equal size.
Each file then holds a patch of some players over some time.  A player with much of the table gets files of
their own, which time alone divides.  A small index says which players and times each file has, and a lookup
opens only the files that can have an answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from battlelake.functions.battle import deck_ids, non_empty, side_tags
from battlelake.plans.battles import distinct_battles, player_battles
from battlelake.session import scratch_path, use_utc, write_and_read
from battlelake.sources import tables

ROWS_PER_FILE = 2_000_000
_CELLS = 1 << 16  # along each direction
_ROWS, _INDEX = "battles", "files"


def player_history(battles: DataFrame) -> DataFrame:
    """One row per player with a tag and distinct battle: its time, type and arena, their result, deck and opponents."""
    distinct = distinct_battles(battles, ["type", "arena", "team", "opponent"], ("id",), ("tag", "crowns", "trophyChange"))
    tags = {f"{side}_tags": F.array_sort(F.array_compact(side_tags(side))) for side in ("team", "opponent")}
    players = player_battles(distinct.withColumns(tags), ["type", "arena", *tags]).where(F.col("player.tag").isNotNull())
    return players.select(
        "player.tag", "battle_key", "battle_time", "type", F.col("arena.id").alias("arena_id"), "result", "player.crowns", F.col("player.trophyChange").alias("trophy_change"),
        F.when(non_empty("player.cards"), deck_ids("player.cards")).alias("deck"), F.when(F.col("side") == "team", F.col("opponent_tags")).otherwise(F.col("team_tags")).alias("opponents"))


def _player(tag: Column) -> Column:
    """A player's place among all others: evenly spread, whatever the tags look like."""
    return F.xxhash64(tag)


def _spread(cell: Column) -> Column:
    """The 16 bits of ``cell`` with a gap behind each."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        cell = cell.bitwiseOR(F.shiftleft(cell, shift)).bitwiseAND(F.lit(mask))
    return cell


def _on_curve(rows: DataFrame, first: int, last: int) -> DataFrame:
    """``rows`` with ``curve``, their place on a curve through players and the time from ``first`` to ``last`` (microseconds)."""
    passed = (F.unix_micros("battle_time") - first) / (last - first + 1)
    cells = rows.withColumns({"__player": F.shiftrightunsigned(_player(F.col("tag")), 48), "__time": F.floor(passed * _CELLS)})
    return cells.withColumn("curve", F.shiftleft(_spread(F.col("__player")), 1).bitwiseOR(_spread(F.col("__time")))).drop("__player", "__time")


def write_history(battles: DataFrame, store: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write the history of all players in ``battles`` to the new folder ``store``.

    The index comes last: a folder without one is from a run that was stopped, and can't be read.
    """
    rows = write_and_read(player_history(battles), "player-history")
    count, first, last = rows.agg(F.count(F.lit(1)), F.coalesce(F.unix_micros(F.min("battle_time")), F.lit(0)), F.coalesce(F.unix_micros(F.max("battle_time")), F.lit(0))).first()
    placed = _on_curve(rows, first, last).repartitionByRange(count // rows_per_file + 1, "curve")
    placed.sortWithinPartitions("tag", "battle_time").drop("curve").write.parquet(f"{store}/{_ROWS}")

    written = rows.sparkSession.read.parquet(f"{store}/{_ROWS}").select("tag", "battle_time", F.col("_metadata.file_name").alias("file"))
    # a file's stretch of the curve may turn corners, so each square that it passes has bounds of its own
    squares = _on_curve(written, first, last).groupBy("file", F.shiftright("curve", 16).alias("square"))
    player = _player(F.col("tag"))
    squares.agg(F.min(player).alias("first_player"), F.max(player).alias("last_player"), F.min("battle_time").alias("first_time"),
                F.max("battle_time").alias("last_time")).coalesce(1).write.parquet(f"{store}/{_INDEX}")


def read_history(spark: SparkSession, store: str, where: Column | None = None) -> DataFrame:
    """The history at ``store``; given a condition on the index, only from the files that meet it."""
    rows, index = spark.read.parquet(f"{store}/{_ROWS}"), spark.read.parquet(f"{store}/{_INDEX}")
    if where is None:
        return rows
    files = [row.file for row in index.where(where).select("file").distinct().collect()]
    return spark.read.schema(rows.schema).parquet(*[f"{store}/{_ROWS}/{file}" for file in files]) if files else rows.limit(0)


def battles_of(spark: SparkSession, store: str, tag: str) -> DataFrame:
    """One player's rows of the history."""
    return read_history(spark, store, _player(F.lit(tag)).between(F.col("first_player"), F.col("last_player"))).where(F.col("tag") == tag)


def battles_between(spark: SparkSession, store: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The history's rows from ``start`` up to but without ``end``."""
    found = read_history(spark, store, (F.col("last_time") >= start) & (F.col("first_time") < end))
    return found.where((F.col("battle_time") >= start) & (F.col("battle_time") < end))


def run_battles_by_player_and_time(spark: SparkSession, root: str) -> DataFrame:
    """Write the history of the players under ``root`` and read it back."""
    use_utc(spark)
    store = scratch_path(spark, "player-histories")
    write_history(tables.battles(spark, root), store)
    return read_history(spark, store)
