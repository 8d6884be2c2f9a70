"""Estimated reach against exact numbers of players, and the growth of the stored sketches."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from battlelake.plans import reach
from battlelake.sources import tables


@pytest.fixture(scope="module")
def players(spark, sf001) -> dict:
    """The exact set of tags of each (day, arena)."""
    exact = defaultdict(set)
    for row in tables.battles(spark, sf001).select("battleTime", "arena.id", "team.tag", F.col("opponent.tag").alias("others")).distinct().collect():
        if row.battleTime and row.id is not None and row.battleTime.endswith(".000Z"):
            exact[dt.datetime.strptime(row.battleTime[:8], "%Y%m%d").date(), row.id].update(set((row.tag or []) + (row.others or [])) - {None})
    return exact


def counted(players: dict, last: dt.date, n: int, arenas) -> int:
    days = {last - dt.timedelta(days=k) for k in range(n)}
    return len(set().union(*[tags for (day, arena), tags in players.items() if day in days and arena in arenas]))


def test_periods_are_within_two_percent(spark, sf001, players):
    rows = {(row.day, row.arena_id): row for row in reach.run_player_reach(spark, sf001).collect()}
    days, arenas = {day for day, _ in players}, {arena for _, arena in players}
    every = [min(days) + dt.timedelta(days=k) for k in range((max(days) - min(days)).days + 1)]
    assert rows.keys() == {(day, arena) for day in every for arena in arenas if counted(players, day, 28, {arena})}
    for (day, arena), row in rows.items():
        for n in (1, 7, 28):
            assert row[f"players_{n}d"] == pytest.approx(counted(players, day, n, {arena}), rel=0.02)


def test_new_dates_are_added_without_the_old_ones(spark, sf001, players, scratch):
    battles, store = tables.battles(spark, sf001), f"{scratch}/reach"
    dates = [row[0] for row in battles.select("extracted_at").distinct().orderBy("extracted_at").collect()]
    cut = dates[len(dates) // 2]
    reach.add_sketches(battles.where(F.col("extracted_at") < cut), store)
    before = set(spark.read.parquet(store).inputFiles())
    for _ in range(2):  # the second time replaces the first
        reach.add_sketches(battles.where(F.col("extracted_at") >= cut), store)
    sketches = spark.read.parquet(store)
    assert before < set(sketches.inputFiles())
    assert sketches.count() == reach.daily_sketches(battles).count()
    last, arenas = max(day for day, _ in players), sorted({arena for _, arena in players})
    for n, asked in ((3, arenas[:1]), (12, arenas[1:4]), (20, None)):
        found = reach.players_between(sketches, last - dt.timedelta(days=n - 1), last, asked).first()[0]
        assert found == pytest.approx(counted(players, last, n, asked or arenas), rel=0.02)
    assert reach.players_between(sketches, dt.date(1999, 1, 1), dt.date(1999, 1, 2)).first()[0] == 0
