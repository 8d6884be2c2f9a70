"""Streams keep track of records that land too late to be counted."""

from __future__ import annotations

from pyspark.sql import functions as F

from battlelake.plans.battles import keyed_battles
from battlelake.sources import tables
from battlelake.streaming import battles as streams


def test_late_battles_go_to_a_table_of_their_own(spark, sf0001, scratch):
    records = tables.battles(spark, sf0001)
    # Made up for the test: every record of one file lands 30 days later than it did.
    moved = records.agg(F.min("source_file")).first()[0]
    later = F.when(F.col("source_file") == moved, F.col("file_time") + F.expr("INTERVAL 30 DAYS")).otherwise(F.col("file_time"))
    landing = f"{scratch}/late-landing"
    records.withColumn("file_time", later).coalesce(1).write.parquet(landing)

    stream = streams.read_landing(spark, landing, records.schema)
    streams.start_late_battles(stream, f"{scratch}/late", f"{scratch}/late-state").awaitTermination(120)
    late = spark.read.parquet(f"{scratch}/late")
    assert late.select("source_file").distinct().collect() == [(moved,)]
    assert late.count() == keyed_battles(records).where(F.col("source_file") == moved).count()
