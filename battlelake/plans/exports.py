"""Exports of staged tables: dated Parquet snapshots and CSV files, read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from battlelake.plans.staging import battle_card_table, team_card_table
from battlelake.session import use_utc, work_root
from battlelake.sinks.csv import read_csv, write_csv
from battlelake.sinks.snapshots import default_run_date, default_run_id, read_snapshot, write_snapshot
from battlelake.sources import tables


def run_sink_parquet_dated(spark: SparkSession, root: str) -> DataFrame:
    """Write the card-pair table as a dated snapshot and read it back."""
    use_utc(spark)
    staged = battle_card_table(tables.battles(spark, root))
    path = write_snapshot(staged, f"{work_root(spark)}/snapshots", default_run_date(), default_run_id())
    return read_snapshot(spark, path)


def run_sink_csv_header(spark: SparkSession, root: str) -> DataFrame:
    """Export the team card table as CSV and read it back with its schema."""
    use_utc(spark)
    cards = team_card_table(tables.battles(spark, root))
    path = write_csv(cards, f"{work_root(spark)}/csv/{uuid.uuid4().hex}")
    return read_csv(spark, path, cards.schema)
