"""Dated Parquet snapshots: ``<root>/transformed_at=<run date>/run_id=<run id>/``.

Writing overwrites only that run's folder, so a rerun with the same run date
and run id leaves exactly one copy, while snapshots of other run ids stay
untouched.  The run id defaults to the run's start time without spaces or
colons, so snapshot folders read back cleanly through globs and partition
discovery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def default_run_date(now: dt.datetime | None = None) -> str:
    """Today's UTC date, ``yyyy-mm-dd``."""
    return (now or dt.datetime.now(dt.timezone.utc)).date().isoformat()


def default_run_id(now: dt.datetime | None = None) -> str:
    """The run's start time in UTC, e.g. ``20250310T061500123456Z``."""
    return (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%dT%H%M%S%fZ")


def snapshot_path(root: str, run_date: str, run_id: str) -> str:
    """Folder of one snapshot."""
    for name, value in (("run_date", run_date), ("run_id", run_id)):
        if not value or any(ch in value for ch in " :/"):
            raise ValueError(f"{name} must be non-empty and free of spaces, colons and slashes: {value!r}")
    return f"{root.rstrip('/')}/transformed_at={run_date}/run_id={run_id}"


def write_snapshot(df: DataFrame, root: str, run_date: str | None = None, run_id: str | None = None,
                   **options) -> str:
    """Write ``df`` as the Parquet snapshot of one run and return its folder.

    Only that folder is replaced.  An empty input still leaves a readable,
    empty snapshot with the input's schema.  ``options`` pass through to the
    writer (for example ``maxRecordsPerFile``).
    """
    now = dt.datetime.now(dt.timezone.utc)
    path = snapshot_path(root, run_date or default_run_date(now), run_id or default_run_id(now))
    df.write.mode("overwrite").options(**options).parquet(path)
    return path


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read one snapshot folder back."""
    return spark.read.parquet(path)
