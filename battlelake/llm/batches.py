"""Batch sizes for functions that read long rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def for_long_texts(spark: SparkSession) -> None:
    """Pass texts to Python 500 at a time where the session still has Spark's default of 10,000 rows, meant for short ones."""
    if spark.conf.get(_ROWS) == "10000":
        spark.conf.set(_ROWS, "500")


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run inside the block pass ``rows`` rows to Python at a time; the session's own setting comes back after it."""
    before = spark.conf.get(_ROWS)
    spark.conf.set(_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(_ROWS, before)
