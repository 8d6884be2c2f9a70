"""Structured Streaming versions of staging and monitoring.

Sources are file streams over a landing folder; files are picked up in
modification-time order.  Append-only outputs go to Parquet file sinks whose
commit log makes them exactly-once across restarts.  Updating aggregates go
to a changelog sink (see :mod:`battlelake.streaming.sinks`) whose per-batch
folders are overwritten on retry, so restarts never double count.
"""
