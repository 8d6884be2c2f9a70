"""Session helpers: UTC time zone, adaptive execution and checkpoint folders."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library relies on.  Battle times are UTC and
# adaptive execution coalesces small shuffles and splits skewed join sides.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
}

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "battlelake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so dates and hours are UTC ones."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or write intermediate tables
    put them under this folder, which every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
    return root.rstrip("/")


def ensure_checkpoint_root(spark: SparkSession, fallback: str) -> str:
    """Return the configured checkpoint folder, setting ``fallback`` only when none is set."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        return fallback.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Folder for tables and streaming state that jobs write on their own.

    This is the cluster's shared ``spark.checkpoint.dir``.  Only a session
    running in local mode without that setting falls back to a fresh local
    temporary folder, which is then recorded as its checkpoint folder.
    """
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise
        import tempfile

        return ensure_checkpoint_root(spark, tempfile.mkdtemp(prefix="battlelake-work-"))


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``purpose``."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def checkpoint(df):
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    spark = df.sparkSession
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        sc.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def write_and_read(df, purpose: str):
    """Cut lineage by writing ``df`` as Parquet under the shared checkpoint folder and reading it back.

    The read-back table has a plan of its own, so iterative jobs that reuse
    each round's result several times keep a plan of constant size.  The shuffle
    files behind it are deleted once it is written, so a job of many steps needs
    disk for one step's shuffles at a time.
    """
    return _write_and_read(df, scratch_path(df.sparkSession, purpose))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a ``write_and_read`` whose tables are deleted when the block ends, so nothing may read them later."""
    paths = []

    def keep(df: DataFrame, purpose: str) -> DataFrame:
        paths.append(scratch_path(spark, purpose))
        return _write_and_read(df, paths[-1])

    try:
        yield keep
    finally:
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.mode("error").option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.parquet(path)
