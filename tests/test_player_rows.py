"""Player statistics find the distinct battles without sorting whole input files."""

from __future__ import annotations

import pytest

from battlelake.plans import player_stats
from battlelake.sources import tables


@pytest.mark.parametrize("name", ["clan_activity_daily", "deck_change_events", "player_daily_summary", "player_sessions",
                                  "player_trophy_progression", "player_win_streaks", "trophy_leaderboard_daily"])
def test_records_are_dealt_out_before_they_are_sorted(spark, sf0001, name):
    result = getattr(player_stats, name)(tables.battles(spark, sf0001))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.rindex("Exchange"):]
