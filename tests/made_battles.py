"""Small tables of battles that a test makes up."""

from __future__ import annotations

from battlelake.schema import BATTLE


def battle_table(spark, records: list[dict]):
    """A table of ``records``, which name only the fields that matter to the test."""
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in BATTLE.fields)}, source_file string, file_time timestamp"
    return spark.createDataFrame([{**dict.fromkeys([*BATTLE.names, "source_file", "file_time"]), **record} for record in records], schema)
