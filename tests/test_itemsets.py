"""Frequent card sets against a count of every combination in every deck."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from battlelake.plans.itemsets import _extend, frequent_card_sets
from tests.made_battles import battle_table


def test_equals_a_count_of_all_combinations(spark):
    pick = random.Random(8)
    uses, wins, n_decks, records = Counter(), Counter(), 0, []
    for number in range(120):
        sides = [{"tag": f"#{side}{number}", "crowns": pick.randrange(3), "cards": [{"id": 26_000_000 + card} for card in pick.sample(range(9), 5)]} for side in "AB"]
        for own, other in (sides, sides[::-1]):
            n_decks += 1
            for size in (2, 3, 4):
                for cards in combinations(sorted(card["id"] for card in own["cards"]), size):
                    uses[cards] += 1
                    wins[cards] += own["crowns"] > other["crowns"]
        records.append({"battleTime": f"20250303T{number // 60:02}{number % 60:02}00.000Z", "team": [sides[0]], "opponent": [sides[1]]})
    found = {tuple(row["cards"]): (row["size"], row["n_decks"], round(row["win_rate"], 9)) for row in frequent_card_sets(battle_table(spark, records), 0.05).collect()}
    assert found == {cards: (len(cards), n, round(wins[cards] / n, 9)) for cards, n in uses.items() if n >= 0.05 * n_decks}
    assert {size for size, _, _ in found.values()} == {2, 3, 4}


def test_nothing_is_frequent_without_battles(spark):
    assert frequent_card_sets(battle_table(spark, [])).count() == 0


def test_a_candidate_is_one_number(spark):
    row = spark.createDataFrame([([1, 12], [1, 2, 5])], "sets array<bigint>, places array<bigint>")
    longer = row.select(_extend(F.col("sets"), F.col("places"), 10).alias("longer"))
    assert longer.schema["longer"].dataType.simpleString() == "array<bigint>"
    assert longer.first()[0] == [12, 15, 125]
