"""Alert on battles that one player's log shows and the opponent's log lacks.

Both players' logs show a one-against-one battle if both are fetched often enough.  A battle has a window of some
days from its first record on.  If only one log shows it by then, while the other shows a later battle, the other
log has a gap.

Each arriving batch of files adds its battle sightings, a few short columns each, to a table by battle day, and
then judges the windows that ended since the batch before.  Every window is therefore judged once, on all
records that belong to it, however late they landed.  A batch that is repeated after a stop writes over its own
folders, so alerts are neither lost nor doubled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from battlelake.functions.battle import battle_key, compact_time, is_compact_time

WINDOW = dt.timedelta(days=7)
_SIGHTINGS = "battle_key string, battle_time timestamp, owner string, other string, file_time timestamp, _batch bigint, day date"
#: Before the first log file.
_NEVER = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def sightings(records: DataFrame) -> DataFrame:
    """The log files that show each one-against-one battle: battle_key, battle_time, owner (of the log), other, file_time."""
    owner, other = F.get("team", F.lit(0))["tag"], F.get("opponent", F.lit(0))["tag"]
    single = (F.size("team") == 1) & (F.size("opponent") == 1) & owner.isNotNull() & other.isNotNull()
    return records.where(is_compact_time(F.col("battleTime")) & single).select(
        battle_key().alias("battle_key"), compact_time(F.col("battleTime")).alias("battle_time"), owner.alias("owner"), other.alias("other"), "file_time").distinct()


def log_files(seen: DataFrame) -> DataFrame:
    """The latest battle of each file of a log: owner, file_time, battle_time."""
    return seen.groupBy("owner", "file_time").agg(F.max("battle_time").alias("battle_time"))


def unconfirmed(seen: DataFrame, files: DataFrame, since: dt.datetime, until: dt.datetime, window: dt.timedelta = WINDOW) -> DataFrame:
    """Battles whose window ended in ``[since, until)`` with one log's records only, though the other log went on.

    ``seen`` has the :func:`sightings` so far, and ``files`` the :func:`log_files`.  Columns: battle_key,
    battle_time, logged_by, missing_from, first_seen.
    """
    length = F.make_dt_interval(secs=F.lit(window.total_seconds()))
    opened = max(since, _NEVER + window) - window
    logs = seen.where(F.col("file_time") >= opened).groupBy("battle_key", "day", "owner").agg(
        F.min("file_time").alias("file_time"), F.first("battle_time").alias("battle_time"), F.first("other").alias("other"))
    battles = logs.groupBy("battle_key", "day").agg(
        F.min(F.struct("file_time", "owner", "other", "battle_time")).alias("first"), F.max("file_time").alias("last"), F.count(F.lit(1)).alias("n_logs"))
    ends = F.col("first.file_time") + length
    alone = battles.where((ends >= since) & (ends < until) & ((F.col("n_logs") == 1) | (F.col("last") > ends)))
    # a battle seen before these windows opened has been judged already
    earlier = seen.where(F.col("file_time") < opened).select("battle_key", "day")
    alone = alone.join(earlier, ["battle_key", "day"], "left_anti").select(
        "battle_key", "first.battle_time", F.col("first.owner").alias("logged_by"), F.col("first.other").alias("missing_from"),
        F.col("first.file_time").alias("first_seen"), ends.alias("ends"))
    # the other log's files meet the alert on the days of its window: a log has a few files a day, whoever's it is
    days = alone.withColumn("file_day", F.explode(F.sequence(F.to_date("first_seen"), F.to_date("ends"))))
    later = files.select(F.col("owner").alias("missing_from"), F.to_date("file_time").alias("file_day"), "file_time", F.col("battle_time").alias("shown"))
    on = ["missing_from", "file_day"]
    went_on = days.join(later, on).where(F.col("file_time").between(F.col("first_seen"), F.col("ends")) & (F.col("shown") > F.col("battle_time")))
    return went_on.select("battle_key", "battle_time", "logged_by", "missing_from", "first_seen").distinct()


def _judge_batch(sink: str, window: dt.timedelta):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sightings(batch).withColumn("day", F.to_date("battle_time")).write.mode("overwrite").partitionBy("day").parquet(f"{sink}/sightings/_batch={batch_id}")
        newest = batch.agg(F.max("file_time").alias("latest"))
        newest.coalesce(1).write.mode("overwrite").parquet(f"{sink}/latest/_batch={batch_id}")
        known = F.col("_batch") <= batch_id
        latest = spark.read.schema("latest timestamp, _batch bigint").option("basePath", f"{sink}/latest").parquet(f"{sink}/latest/_batch=*").where(known)
        before, now = latest.agg(F.max(F.when(F.col("_batch") < batch_id, F.unix_micros("latest"))), F.max(F.unix_micros("latest"))).first()
        since, until = (_NEVER + dt.timedelta(microseconds=at or 0) for at in (before, now))
        seen = spark.read.schema(_SIGHTINGS).option("basePath", f"{sink}/sightings").parquet(f"{sink}/sightings/_batch=*").where(known)
        recent = seen.where(F.col("file_time") >= max(since, _NEVER + window) - window)
        unconfirmed(seen, log_files(recent), since, until, window).write.mode("overwrite").parquet(f"{sink}/alerts/_batch={batch_id}")
    return write


def start_unconfirmed_battles(stream: DataFrame, sink: str, checkpoint: str, window: dt.timedelta = WINDOW) -> StreamingQuery:
    """Judge the windows that arriving files close, append the alerts under ``sink``, then stop once caught up.

    Files arrive whole and in the order of their ``file_time``.
    """
    return stream.writeStream.foreachBatch(_judge_batch(sink, window)).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """All alerts so far: battle_key, battle_time, logged_by, missing_from, first_seen."""
    return spark.read.option("basePath", f"{sink}/alerts").parquet(f"{sink}/alerts/_batch=*").drop("_batch")
