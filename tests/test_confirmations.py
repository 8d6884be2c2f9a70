"""Alerts on battles that only one log shows, against a plain search, with a stop between the files."""

from __future__ import annotations

import datetime as dt
import os
import random

from battlelake.schema import BATTLE
from battlelake.streaming import confirmations
from battlelake.streaming.battles import read_landing
from battlelake.streaming.sinks import run_to_end

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
WINDOW = dt.timedelta(days=2)


def alerts_plainly(records: list[tuple]) -> set:
    """Records are (battle time, owner of the log, other player, file time)."""
    latest, out = max(record[3] for record in records), set()
    for battle in {(time, *sorted((owner, other))) for time, owner, other, _ in records}:
        copies = [(file, owner, other) for time, owner, other, file in records if (time, *sorted((owner, other))) == battle]
        first = min(file for file, _, _ in copies)
        logs = {(owner, other) for file, owner, other in copies if file <= first + WINDOW}
        if len(logs) == 1 and first + WINDOW < latest:
            (logged_by, missing_from), = logs
            if any(owner == missing_from and time > battle[0] and first <= file <= first + WINDOW for time, owner, _, file in records):
                out.add((battle[0], logged_by, missing_from, first))
    return out


def test_alerts_equal_a_plain_search_across_a_stop(spark, scratch):
    pick, records = random.Random(1), []
    for _ in range(150):
        played = START + dt.timedelta(hours=pick.randrange(240))
        a, b = pick.sample(["#A", "#B", "#C", "#HOT", "#HOT2"], 2)
        for owner, other in [(a, b), (b, a)][:pick.choice([1, 1, 2])]:
            for _ in range(pick.choice([1, 1, 2])):  # later fetches show a battle again, some of them after its window
                records.append((played, owner, other, played + dt.timedelta(hours=pick.choice([1, 5, 47, 48, 49, 120]))))
    records.sort(key=lambda record: record[3])

    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in BATTLE.fields)}, file_time timestamp"
    times = sorted({record[3] for record in records})
    waves, sink = [times[:len(times) // 3], times[len(times) // 3:]], f"{scratch}/sink"
    landing = f"{scratch}/landing"
    number = 0
    for wave in waves:
        for at in range(0, len(wave), 12):
            rows = [{**dict.fromkeys(BATTLE.names), "battleTime": f"{time:%Y%m%dT%H%M%S}.000Z", "team": [{"tag": owner}], "opponent": [{"tag": other}], "file_time": file}
                    for time, owner, other, file in records if file in wave[at:at + 12]]
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/{number:03}")
            for name in os.listdir(f"{landing}/{number:03}"):
                os.utime(f"{landing}/{number:03}/{name}", (1_700_000_000 + number,) * 2)
            number += 1
        stream = read_landing(spark, f"{landing}/*", spark.createDataFrame([], schema).schema)
        run_to_end(confirmations.start_unconfirmed_battles(stream, sink, f"{scratch}/checkpoint", WINDOW))

    got = [(row["battle_time"].astimezone(dt.timezone.utc), row["logged_by"], row["missing_from"], row["first_seen"].astimezone(dt.timezone.utc))
           for row in confirmations.read_alerts(spark, sink).collect()]
    wanted = alerts_plainly(records)
    assert len(wanted) > 10 and len(got) == len(set(got)) and set(got) == wanted
