"""Players' daily ratings equal a plain loop over days and games."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from battlelake.plans.ratings import _after, player_period_rating, ranked_games
from battlelake.sources import tables


def _plain_ratings(games) -> dict:
    q = math.log(10) / 400
    by_day = defaultdict(lambda: defaultdict(list))
    for g in games:
        by_day[g.day][g.tag].append((g.rival, g.score))
    rating, deviation, result = defaultdict(lambda: 1500.0), defaultdict(lambda: 350.0), {}
    day_before = None
    for day in sorted(by_day):
        for _ in range((day - day_before).days if day_before else 0):
            for tag in deviation:
                deviation[tag] = min(350.0, math.hypot(deviation[tag], 34.6))
        day_before = day
        new = {}
        for tag, played in by_day[day].items():
            information = surprise = 0.0
            for rival, score in played:
                g = 1 / math.sqrt(1 + 3 * q * q * deviation[rival] ** 2 / math.pi ** 2)
                e = 1 / (1 + 10 ** (-g * (rating[tag] - rating[rival]) / 400))
                information += g * g * e * (1 - e)
                surprise += g * (score - e)
            precision = 1 / deviation[tag] ** 2 + q * q * information
            new[tag] = (rating[tag] + q / precision * surprise, 1 / math.sqrt(precision))
            result[day, tag] = (*new[tag], len(played))
        for tag, (r, d) in new.items():
            rating[tag], deviation[tag] = r, d
    return result


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_ratings_equal_plain_loop(spark, request, folder):
    battles = tables.battles(spark, request.getfixturevalue(folder))
    expected = _plain_ratings(ranked_games(battles).collect())
    rows = player_period_rating(battles).collect()
    assert len(rows) == len(expected) > 0
    for r in rows:
        assert (r.rating, r.deviation, r.n_battles) == pytest.approx(expected[r.day, r.tag], rel=1e-9)


def test_no_games(spark, sf0001):
    assert player_period_rating(tables.battles(spark, sf0001).where("false")).collect() == []


def test_no_day_broadcasts_the_ratings(spark):
    ratings = spark.createDataFrame([], "tag string, rating double, deviation double, day date, n_battles bigint")
    games = spark.createDataFrame([], "day date, tag string, rival string, score double")
    after = _after(ratings, games, F.current_date())
    assert "Broadcast" not in after._jdf.queryExecution().executedPlan().toString()
