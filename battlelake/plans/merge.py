"""A battle table keyed by battle, merged one extraction day at a time.

Each day's records upsert into the table: per battle key the copy with the
greatest (file_time, source_file) wins.  So the order of days doesn't matter, a
rerun changes nothing, and a day that arrives late loses nothing.

The table is partitioned by the day of the battle.  A merge reads and replaces
only the partitions that its records fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from battlelake.plans.quality import counted_records
from battlelake.session import use_utc, work_root, write_and_read
from battlelake.sources import tables

KEYED_COLUMNS = ["battle_key", "source_file", "file_time", "battleTime", "type", "owner_tag", "team_crowns", "opponent_crowns"]


def keyed_rows(battles: DataFrame) -> DataFrame:
    """Records with a battle time and two non-empty sides, in the keyed table's columns."""
    recs = counted_records(battles)
    return recs.select("battle_key", "source_file", "file_time", "battleTime", "type",
                       F.get(F.col("team"), 0)["tag"].alias("owner_tag"),
                       F.get(F.col("team"), 0)["crowns"].alias("team_crowns"),
                       F.get(F.col("opponent"), 0)["crowns"].alias("opponent_crowns"))


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Per battle key, the row with the greatest (file_time, source_file)."""
    payload = F.struct(*[F.col(c) for c in KEYED_COLUMNS if c != "battle_key"])
    return (rows.groupBy("battle_key")
            .agg(F.max_by(payload, F.struct("file_time", "source_file")).alias("r"))
            .select("battle_key", "r.*"))


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def merge_day(day_rows: DataFrame, table: str) -> None:
    """Upsert keyed rows into the table at ``table``.

    The merged partitions are complete in the checkpoint folder before any is
    replaced, so a merge that stops midway is repaired by running it again.
    """
    spark = day_rows.sparkSession
    battle_day = F.substring(F.regexp_replace("battleTime", "-", ""), 1, 8).alias("battle_day")
    day_rows = write_and_read(day_rows.select(*KEYED_COLUMNS, battle_day), "merge")
    touched = [r[0] for r in day_rows.select("battle_day").distinct().collect()]  # calendar days
    stored = _read(spark, table)
    if stored is not None:
        stored = stored.withColumn("battle_day", F.col("battle_day").cast("string")).where(F.col("battle_day").isin(touched))
        day_rows = day_rows.unionByName(stored.select(day_rows.columns))
    merged = write_and_read(latest_per_key(day_rows.select(KEYED_COLUMNS)).select("*", battle_day), "merge")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("battle_day").parquet(table)


def merge_days(battles: DataFrame, root: str) -> DataFrame:
    """Upsert every extraction day of ``battles`` not merged yet into the keyed table under ``root``; returns the table.

    Merged days are logged beside the table, so a restart continues where a stop left off.
    """
    spark = battles.sparkSession
    table, log = f"{root}/battles", f"{root}/merged_days"
    merged = _read(spark, log)
    done = {r.day for r in merged.collect()} if merged is not None else set()
    for day in sorted(str(r[0]) for r in battles.select("extracted_at").where("extracted_at is not null").distinct().collect()):
        if day not in done:
            merge_day(keyed_rows(battles.where(F.col("extracted_at") == F.lit(day).cast("date"))), table)
            spark.createDataFrame([(day,)], "day string").write.mode("append").parquet(log)
    stored = _read(spark, table)
    return (keyed_rows(battles).limit(0) if stored is None else stored).select(KEYED_COLUMNS)


def run_battle_upsert_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge all days of the ``battles`` table under ``root`` into a fresh keyed table."""
    use_utc(spark)
    import uuid

    table = f"{work_root(spark)}/battle_upsert_merge/{uuid.uuid4().hex}"
    return merge_days(tables.battles(spark, root), table).select(*KEYED_COLUMNS)
