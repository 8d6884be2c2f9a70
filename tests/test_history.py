"""Lookups in the table of player histories: their rows, and how few files they open."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from battlelake.plans import history
from battlelake.sources import tables
from tests.compare import assert_same, duck_connection
from battlelake.plans.reference_sql import reference_sql


@pytest.fixture(scope="module")
def store(spark, sf001, tmp_path_factory) -> str:
    store = f"{tmp_path_factory.mktemp('history')}/store"
    history.write_history(tables.battles(spark, sf001), store, rows_per_file=150)
    return store


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_holds_every_players_battles(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_same(history.run_battles_by_player_and_time(spark, root), duck_connection(root), reference_sql("battles_by_player_and_time"))


def test_players_are_found_in_few_files(spark, store):
    rows = history.read_history(spark, store)
    files, counts = len(rows.inputFiles()), rows.groupBy("tag").count().orderBy(F.desc("count"), "tag").collect()
    assert files > 50
    for tag, count in [counts[0], counts[1], counts[len(counts) // 2], counts[-1]]:
        found = history.battles_of(spark, store, tag)
        assert found.count() == count
        assert not found.exceptAll(rows.where(F.col("tag") == tag)).count()
        assert len(found.inputFiles()) <= 0.2 * files + count / 150
    assert history.battles_of(spark, store, "#NOBODY").count() == 0


def test_periods_are_found_in_few_files(spark, store):
    rows = history.read_history(spark, store)
    for start, length in ((dt.datetime(2025, 3, 9, 18), dt.timedelta(hours=3)), (dt.datetime(2025, 3, 20), dt.timedelta(days=1))):
        found = history.battles_between(spark, store, start, start + length)
        assert found.count() == rows.where((F.col("battle_time") >= start) & (F.col("battle_time") < start + length)).count() > 0
        assert len(found.inputFiles()) <= 0.25 * len(rows.inputFiles())
    assert history.battles_between(spark, store, dt.datetime(2001, 1, 1), dt.datetime(2002, 1, 1)).count() == 0
