"""Streaming sinks and runners.

``changelog`` writes every micro-batch's updated rows into ``_batch=<id>``;
a retried batch overwrites its own folder, so the log is exactly-once.
:func:`read_changelog` keeps, per key, the row of the latest batch: the
current value of an aggregate maintained in update mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to process everything available, then raise its error if any."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def start_append(df: DataFrame, sink: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Append rows to a Parquet file sink, processing all available input, then stop."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    return writer.start(sink)


def changelog_writer(path: str):
    """A ``foreachBatch`` function writing each batch's rows to ``path/_batch=<id>`` (overwrite)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/_batch={batch_id}")
    return write


def start_changelog(df: DataFrame, sink: str, checkpoint: str, output_mode: str = "update") -> StreamingQuery:
    """Maintain an aggregate in ``output_mode`` and log every batch's updated rows, then stop."""
    return (df.writeStream.outputMode(output_mode).foreachBatch(changelog_writer(sink))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_changelog(spark: SparkSession, sink: str, keys: Sequence[str]) -> DataFrame:
    """The latest row per key across all logged batches."""
    log = spark.read.option("basePath", sink).parquet(f"{sink}/_batch=*")
    cols = [c for c in log.columns if c not in keys and c != "_batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("_batch")).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])
