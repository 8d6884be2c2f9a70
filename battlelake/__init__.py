"""battlelake: Spark jobs that stage card-game battle logs and analyse them.

The library is a set of ``DataFrame -> DataFrame`` functions grouped by role:

* ``sources``   -- reading raw JSON logs, raw log lines and staged tables
* ``operators`` -- generic reshaping: struct flattening, array unnesting,
                   positional pairing, keys and ranks, skew-safe ordered scans
* ``functions`` -- column expressions for the battle-log domain
* ``plans``     -- the staging job and the analytics built on staged battles
* ``streaming`` -- Structured Streaming versions of staging and monitoring
* ``sinks``     -- rerun-safe Parquet snapshots and lossless CSV export

Every function builds a lazy plan; nothing is collected to the driver unless
its size is bounded and checked first.
"""

__all__ = ["sources", "operators", "functions", "plans", "streaming", "sinks"]
