"""Bounds of win rates: how often they hold the true rate, and that partitioning doesn't matter."""

from __future__ import annotations

import random

from battlelake.plans.intervals import card_win_rate_intervals
from battlelake.sources import tables
from tests.made_battles import battle_table


def test_bounds_hold_the_true_rate_as_often_as_stated(spark):
    pick, records = random.Random(5), []
    for number in range(20_000):  # each of 200 cards has 100 battles that it wins with a chance of its own
        card = number % 200
        records.append({"battleTime": f"202503{3 + number // 3600:02}T00{number // 60 % 60:02}{number % 60:02}.000Z",
                        "team": [{"tag": f"#A{number}", "crowns": int(pick.random() < 0.3 + card / 500), "cards": [{"id": card}]}], "opponent": [{"tag": "#B", "crowns": 0}]})
    rows = card_win_rate_intervals(battle_table(spark, records), confidence=0.9).collect()
    held = sum(row.low <= 0.3 + row.card_id / 500 <= row.high for row in rows)
    assert len(rows) == 200 and all(row.n_decks == 100 for row in rows)
    assert 0.83 <= held / 200 <= 0.96


def test_partitioning_changes_nothing(spark, sf0001):
    battles = tables.battles(spark, sf0001)
    first, second = (sorted(card_win_rate_intervals(battles.repartition(n)).collect()) for n in (1, 7))
    assert first == second
    assert all(row.low <= row.win_rate <= row.high for row in first if row.n_decks > 30)
