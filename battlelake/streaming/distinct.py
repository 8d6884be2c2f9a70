"""Count each battle of a stream once, however late its copies land.

The battles seen so far are a table by battle day, not state that has to be forgotten at some time.  Each batch of
arriving files looks its battles up there, on the days it has battles of, and adds the new ones.  What a batch
writes goes to folders of its own, and it reads only those of earlier batches.  So a batch that is repeated after a
stop writes the same again, and nothing is lost or counted twice.

Files arrive whole and in the order of their ``file_time``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from battlelake.functions.battle import battle_key, non_empty, utc_day
from battlelake.plans.battles import distinct_battles, loss_flag, player_battles, win_flag

#: The day of battles whose time isn't in the usual form.
_NO_DAY = dt.date(1970, 1, 1)


def _unseen(battles: DataFrame, table: str, batch_id: int) -> DataFrame:
    """The rows of ``battles`` (battle_key, day and more) that no batch before ``batch_id`` added to ``table``."""
    if batch_id == 0:
        return battles
    days = [row.day for row in battles.select("day").distinct().collect()]
    earlier = [f"{table}/_batch={number}" for number in range(batch_id)]
    known = battles.sparkSession.read.schema("battle_key string, day date").option("basePath", table).parquet(*earlier).where(F.col("day").isin(days))
    return battles.join(known, ["battle_key", "day"], "left_anti")


def write_by_day(battles: DataFrame, path: str) -> None:
    """Write ``battles`` by day.  A day's rows come together first: otherwise every task writes a file for every day."""
    battles.hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(path)


def _start(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def first_copies(records: DataFrame) -> DataFrame:
    """Each battle's earliest record, of those in one file time the one with the smallest file URI; battles without a time or a side are left out."""
    complete = records.where(F.col("battleTime").isNotNull() & non_empty("team") & non_empty("opponent"))
    copy = F.struct("file_time", "source_file", "battleTime", F.get("team", F.lit(0))["tag"].alias("owner_tag"))
    first = complete.groupBy(battle_key().alias("battle_key")).agg(F.min(copy).alias("copy"))
    return first.select("battle_key", "copy.source_file", "copy.file_time", "copy.battleTime", "copy.owner_tag",
                        F.coalesce(utc_day("copy.battleTime"), F.lit(_NO_DAY)).alias("day"))


def start_first_copies(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append each battle to ``sink`` when its first record arrives, then stop once caught up."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_by_day(_unseen(first_copies(batch), sink, batch_id), f"{sink}/_batch={batch_id}")
    return _start(stream, write, checkpoint)


def read_first_copies(spark: SparkSession, sink: str) -> DataFrame:
    """All battles so far: battle_key, source_file, file_time, battleTime, owner_tag."""
    return spark.read.option("basePath", sink).parquet(f"{sink}/_batch=*").drop("_batch", "day")


def start_player_activity(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Add what the new battles of each batch change in the players' totals, then stop once caught up."""
    def write(batch: DataFrame, batch_id: int) -> None:
        fields = ("tag", "crowns", "trophyChange")
        added = f"{sink}/battles/_batch={batch_id}"
        battles = distinct_battles(batch, ["team", "opponent"], (), fields)
        write_by_day(_unseen(battles, f"{sink}/battles", batch_id), added)
        new = batch.sparkSession.read.schema(battles.schema).parquet(added)
        changes = player_battles(new).groupBy(F.col("player.tag").alias("tag")).agg(
            F.count(F.lit(1)).alias("n_battles"), F.sum(win_flag()).alias("n_wins"), F.sum(loss_flag()).alias("n_losses"),
            F.coalesce(F.sum("player.trophyChange"), F.lit(0)).alias("trophy_change"), F.max("battle_time").alias("last_battle_time"))
        changes.write.mode("overwrite").parquet(f"{sink}/changes/_batch={batch_id}")
    return _start(stream, write, checkpoint)


def read_player_activity(spark: SparkSession, sink: str) -> DataFrame:
    """The totals so far: tag, n_battles, n_wins, n_losses, trophy_change, last_battle_time."""
    changes = spark.read.option("basePath", f"{sink}/changes").parquet(f"{sink}/changes/_batch=*")
    sums = [F.sum(name).alias(name) for name in ("n_battles", "n_wins", "n_losses", "trophy_change")]
    return changes.groupBy("tag").agg(*sums, F.max("last_battle_time").alias("last_battle_time"))
