"""Breaks in a card's usage against every way to split a short series, and where the test planted them."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest

from battlelake.plans.breaks import card_meta_breaks, level_starts
from tests.made_battles import battle_table


def cost(used, total, starts, penalty):
    found = 0.0
    for low, high in zip(starts, [*starts[1:], len(used)]):
        x, n = sum(used[low:high]), sum(total[low:high])
        found += penalty - sum(part * math.log(part / n) for part in (x, n - x) if part)
    return found


@pytest.mark.parametrize("seed", range(12))
def test_no_other_split_is_better(seed):
    pick = random.Random(seed)
    total = [pick.randrange(1, 60) for _ in range(9)]
    used = [round(n * pick.choice([0, 0.1, 0.5, 1])) for n in total]
    penalty = pick.choice([0.5, 3, 20])
    best = min(cost(used, total, [0, *cuts], penalty) for size in range(9) for cuts in combinations(range(1, 9), size))
    assert cost(used, total, level_starts(np.array(used), np.array(total), penalty), penalty) == pytest.approx(best)


def test_planted_breaks(spark):
    # card 1 is in every deck, card 2 comes into fashion on the 6th, card 3 is dropped on the 9th
    records = []
    for day in range(3, 13):
        for number in range(40):
            cards = [1] + [2] * (number % 10 < (8 if day >= 6 else 1)) + [3] * (day < 9)
            records.append({"battleTime": f"202503{day:02}T00{number:02}00.000Z", "team": [{"tag": f"#A{number}", "crowns": 1, "cards": [{"id": card} for card in cards]}],
                            "opponent": [{"tag": "#B", "crowns": 0}]})
    found = {tuple(row) for row in card_meta_breaks(battle_table(spark, records + records[::3])).collect()}
    assert found == {(2, dt.date(2025, 3, 6), 0.1, 0.8), (3, dt.date(2025, 3, 9), 1.0, 0.0)}
    assert card_meta_breaks(battle_table(spark, [])).collect() == []
