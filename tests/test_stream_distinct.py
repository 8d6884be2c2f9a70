"""Battles and copies that land weeks late, and batches repeated after a stop, leave the same tables as one pass over all records."""

from __future__ import annotations

import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from battlelake.plans.battles import distinct_battles, loss_flag, player_battles, win_flag
from battlelake.sources import tables
from battlelake.streaming import battles as streams
from battlelake.streaming import distinct


@pytest.fixture()
def late(spark, sf0001):
    """Records of which every seventh file, made up for the test, lands 30 days later than it did, in a copy or as the only one."""
    records = tables.battles(spark, sf0001)
    moved = F.pmod(F.xxhash64("source_file"), F.lit(7)) == 0
    later = F.when(moved, F.col("file_time") + F.expr("INTERVAL 30 DAYS")).otherwise(F.col("file_time"))
    return records.withColumn("file_time", later)


def run(spark, records, scratch, start, stop_after=None):
    """Stream ``records`` in four batches; with ``stop_after``, as if it had stopped just before that batch was noted as done."""
    landing = f"{scratch}/landing"
    edges = records.approxQuantile("t", [0.25, 0.5, 0.75], 0.01)
    batch = sum((F.col("t") > edge).cast("int") for edge in edges)
    for number in range(4):
        part = records.where(batch == number).drop("t").coalesce(1)
        part.write.mode("append").parquet(landing)
        start(streams.read_landing(spark, landing, records.drop("t").schema), f"{scratch}/sink", f"{scratch}/state").awaitTermination(300)
        if number == stop_after:
            # the test's own folder: without the note of its end, the batch runs again
            shutil.move(f"{scratch}/state/commits/{number}", f"{scratch}/{number}")
            shutil.move(f"{scratch}/state/commits/.{number}.crc", f"{scratch}/.{number}.crc")
    return f"{scratch}/sink"


def rows(df) -> Counter:
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize("stop_after", [None, 2])
def test_each_battle_is_emitted_once(spark, late, scratch, stop_after):
    timed = late.withColumn("t", F.unix_seconds("file_time"))
    sink = run(spark, timed, scratch, distinct.start_first_copies, stop_after)
    assert rows(distinct.read_first_copies(spark, sink)) == rows(distinct.first_copies(late).drop("day"))


def test_late_battles_count(spark, late, scratch):
    timed = late.withColumn("t", F.unix_seconds("file_time"))
    sink = run(spark, timed, scratch, distinct.start_player_activity, 1)
    whole = player_battles(distinct_battles(late, ["team", "opponent"])).groupBy(F.col("player.tag").alias("tag")).agg(
        F.count(F.lit(1)).alias("n_battles"), F.sum(win_flag()).alias("n_wins"), F.sum(loss_flag()).alias("n_losses"),
        F.coalesce(F.sum("player.trophyChange"), F.lit(0)).alias("trophy_change"), F.max("battle_time").alias("last_battle_time"))
    assert rows(distinct.read_player_activity(spark, sink)) == rows(whole)


def test_a_batch_writes_few_files_a_day(spark, scratch):
    battles = spark.range(600, numPartitions=6).selectExpr("id AS battle_key", "date_add(DATE'2025-03-01', int(id % 3)) AS day")
    distinct.write_by_day(battles, f"{scratch}/battles")
    assert len(spark.read.parquet(f"{scratch}/battles").inputFiles()) == 3
