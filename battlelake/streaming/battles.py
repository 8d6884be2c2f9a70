"""Streaming queries over battle records and raw lines landing as files.

Event time is the battle time; arrival time is the file time.  Watermarks
bound every piece of state: hourly windows close once their hour is complete.
Queries that must know a battle again at any time are in
:mod:`battlelake.streaming.distinct`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from battlelake.functions.battle import battle_key, compact_time, deck_ids, is_compact_time, non_empty
from battlelake.plans.raw_lines import good_lines, line_verdicts
from battlelake.plans.daily import stage_lines
from battlelake.plans.staging import battle_card_table
from battlelake.streaming.sinks import start_append, start_changelog

# Records landing more than this after their battle go to a table of their own (see late_battles).
COPY_HORIZON = "7 days"
# How far out of order files may land without losing rows.
LANDING_DISORDER = "7 days"
# Records landing more than this after their battle are too late for hourly usage.
USAGE_LATENESS_HOURS = 24


def read_landing(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A file stream of Parquet files landing in ``landing``, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(landing))


def card_pair_stream(stream: DataFrame) -> DataFrame:
    """The staged card-pair rows of each arriving record (stateless, so nothing is ever late)."""
    return battle_card_table(stream)


def start_card_pair_stream(stream: DataFrame, sink: str, checkpoint: str):
    """Append card-pair rows to a Parquet sink, exactly once across restarts."""
    return start_append(card_pair_stream(stream), sink, checkpoint)


def _keyed(stream: DataFrame) -> DataFrame:
    return (stream.where(is_compact_time(F.col("battleTime")) & non_empty(F.col("team")) & non_empty(F.col("opponent")))
            .withColumn("battle_key", battle_key())
            .withColumn("battle_time", compact_time(F.col("battleTime"))))


def hourly_card_usage(stream: DataFrame) -> DataFrame:
    """Per battle-time hour and card: decks using the card, copies counted once, very late records dropped."""
    timely = _keyed(stream).where(
        F.col("file_time") <= F.col("battle_time") + F.expr(f"INTERVAL {USAGE_LATENESS_HOURS} HOURS"))
    unique = (timely.withWatermark("battle_time", f"{USAGE_LATENESS_HOURS + 1} hours")
              .dropDuplicatesWithinWatermark(["battle_key"]))
    players = F.concat(F.col("team"), F.col("opponent"))
    decks = unique.select("battle_time", F.explode(players).alias("p")).where(non_empty(F.col("p.cards")))
    cards = decks.select("battle_time", F.explode(deck_ids(F.col("p.cards"))).alias("card_id"))
    return (cards.groupBy(F.window("battle_time", "1 hour").alias("w"), "card_id")
            .agg(F.count(F.lit(1)).alias("n_decks"))
            .select(F.col("w.start").alias("window_start"), "card_id", "n_decks"))


def late_battle_monitor(stream: DataFrame, disorder: str = LANDING_DISORDER) -> DataFrame:
    """Per landing hour: records, records over a day late, bad battle times and the largest lag."""
    t = compact_time(F.col("battleTime"))
    staged = (stream.withColumn("battle_time", t)
              .withColumn("lag_s", F.unix_micros(F.col("file_time")) / 1e6 - F.unix_micros(F.col("battle_time")) / 1e6))
    return (staged.withWatermark("file_time", disorder)
            .groupBy(F.window("file_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.sum(F.when(F.col("lag_s") > 24 * 3600, 1).otherwise(0)).cast("long").alias("n_late"),
                 F.sum(F.when(F.col("battle_time").isNull(), 1).otherwise(0)).cast("long").alias("n_bad_time"),
                 (F.max("lag_s") / 3600).alias("max_lag_hours"))
            .select(F.col("w.start").alias("hour"), "n_records", "n_late", "n_bad_time", "max_lag_hours"))


def _too_late(horizon: str) -> Column:
    return F.coalesce(F.col("file_time") > F.col("battle_time") + F.expr(f"INTERVAL {horizon}"), F.lit(False))


def late_battles(stream: DataFrame, horizon: str = COPY_HORIZON) -> DataFrame:
    """Records that landed more than ``horizon`` after their battle, to find log files that are fetched too seldom."""
    return _keyed(stream).where(_too_late(horizon))


def quarantined_lines(stream: DataFrame, disorder: str = LANDING_DISORDER) -> DataFrame:
    """Bad raw lines with their reason, each (file, line) reported once."""
    bad = line_verdicts(stream).where(F.col("reason").isNotNull())
    return (bad.select("source_file", "line_no", "line", "reason", "file_time")
            .withWatermark("file_time", disorder)
            .dropDuplicatesWithinWatermark(["source_file", "line_no"])
            .drop("file_time"))


def staged_good_lines(stream: DataFrame) -> DataFrame:
    """Card-pair rows of the good lines, staged as they arrive."""
    return stage_lines(good_lines(stream))


def start_hourly_card_usage(stream: DataFrame, sink: str, checkpoint: str):
    return start_changelog(hourly_card_usage(stream), sink, checkpoint)


def start_late_battle_monitor(stream: DataFrame, sink: str, checkpoint: str):
    return start_changelog(late_battle_monitor(stream), sink, checkpoint)


def start_late_battles(stream: DataFrame, sink: str, checkpoint: str):
    return start_append(late_battles(stream), sink, checkpoint)


def start_quarantine(stream: DataFrame, sink: str, checkpoint: str):
    return start_append(quarantined_lines(stream), sink, checkpoint)


def start_good_line_staging(stream: DataFrame, sink: str, checkpoint: str):
    return start_append(staged_good_lines(stream), sink, checkpoint)
