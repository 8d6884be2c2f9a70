"""Staged Parquet tables, one folder or file per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


#: Session setting: deal the rows of every scanned table out to so many partitions.  Unset, scans stay as they are.
SCAN_PARTITIONS = "battlelake.scan.partitions"


def load_table(spark: SparkSession, root: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read one staged Parquet table.  Filters and projections push into the scan.

    A table written as one row group is read by one task.  For such tables the
    caller can ask for ``partitions``, here or in the session's settings.
    """
    df = spark.read.parquet(table_path(root, name))
    partitions = partitions or int(spark.conf.get(SCAN_PARTITIONS, "0"))
    return df.repartition(partitions) if partitions else df


def battles(spark: SparkSession, root: str) -> DataFrame:
    """Parsed battle records, one row per record read from a log file."""
    return load_table(spark, root, "battles")


def battle_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of battle-log files, one row per line."""
    return load_table(spark, root, "battle_lines")


def cards(spark: SparkSession, root: str) -> DataFrame:
    """The card catalog (a small dimension table, read as is)."""
    return spark.read.parquet(table_path(root, "cards"))


def patches(spark: SparkSession, root: str) -> DataFrame:
    """The calendar of game updates (a small dimension table, read as is)."""
    return spark.read.parquet(table_path(root, "patches"))
