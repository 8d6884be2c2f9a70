"""Effects of card swaps against a search over all pairs of decks."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from battlelake.plans.swaps import card_swap_effect
from battlelake.schema import BATTLE


def test_equals_a_search_over_all_pairs_of_decks(spark):
    pick = random.Random(4)
    uses, wins, records = Counter(), Counter(), []
    for number in range(250):
        sides = []
        for side in "AB":
            cards = [pick.randrange(7) for _ in range(pick.choice([0, 1, 2, 3, 3, 4]))]
            sides.append({"tag": f"#{side}{number}", "crowns": pick.randrange(3), "cards": [{"id": card} for card in cards] if cards else None})
        for own, other in (sides, sides[::-1]):
            if own["cards"]:
                deck = frozenset(card["id"] for card in own["cards"])
                uses[deck] += 1
                wins[deck] += own["crowns"] > other["crowns"]
        records += [{"battleTime": f"20250303T{number // 60:02}{number % 60:02}00.000Z", "team": [sides[0]], "opponent": [sides[1]]}] * pick.choice([1, 2])

    found = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for left, right in combinations(uses, 2):
        if len(left - right) == len(right - left) == 1:
            (a, first), (b, second) = sorted([(min(left - right), left), (min(right - left), right)], key=lambda part: part[0])
            weight = uses[first] * uses[second] / (uses[first] + uses[second])
            entry = found[a, b]
            entry[0] += 1
            entry[1] += weight
            entry[2] += weight * wins[first] / uses[first]
            entry[3] += weight * wins[second] / uses[second]

    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in BATTLE.fields)}, source_file string, file_time timestamp"
    battles = spark.createDataFrame([{**dict.fromkeys([*BATTLE.names, "source_file", "file_time"]), **record} for record in records], schema)
    out = {(row["card_a"], row["card_b"]): (row["n_pairs"], row["win_rate_a"], row["win_rate_b"]) for row in card_swap_effect(battles).collect()}
    assert out.keys() == found.keys()
    for pair, (count, total, first, second) in found.items():
        assert out[pair] == (count, pytest.approx(first / total), pytest.approx(second / total))
