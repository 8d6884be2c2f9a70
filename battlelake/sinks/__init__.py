"""Sinks: rerun-safe dated Parquet snapshots and lossless CSV exports."""
