"""The public table against pseudonyms worked out by hand, and that it gives nobody away."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

from battlelake.plans import publishing
from battlelake.plans.history import player_history
from battlelake.sources import tables
from tests.made_battles import battle_table


def named(text: str) -> str:
    return hmac.new(b"made up", text.encode(), hashlib.sha256).hexdigest()


def test_equals_pseudonyms_worked_out_by_hand(spark):
    record = {"battleTime": "20250303T235959.000Z", "type": "duel2v2", "arena": {"id": 5, "name": "A"},
              "team": [{"tag": "#A", "crowns": 2, "cards": [{"id": 9}, {"id": 3}]}, {"tag": "#É", "crowns": 2, "cards": []}],
              "opponent": [{"tag": "#B", "crowns": 0}, {"tag": None, "crowns": 0}]}
    swapped = {**record, "team": record["opponent"], "opponent": record["team"]}
    key = named("20250303T235959.000Z|#A,#B,#É")
    first = min("#A", "#É", "#B", key=named)
    sides = {tag: 1 if (tag == "#B") == (first == "#B") else 2 for tag in ("#A", "#É", "#B")}
    expected = {(key, named(tag), dt.date(2025, 3, 3), "duel2v2", 5, sides[tag], crowns, deck)
                for tag, crowns, deck in (("#A", 2, (3, 9)), ("#É", 2, None), ("#B", 0, None))}
    for records in ([record], [swapped], [record, swapped]):
        rows = publishing.public_battles(battle_table(spark, records), "made up").collect()
        assert len(rows) == 3
        assert {(*row[:-1], row.deck and tuple(row.deck)) for row in rows} == expected


def test_gives_nobody_away(spark, sf0001, scratch):
    battles = tables.battles(spark, sf0001)
    plan = publishing.public_battles(battles, "never to be seen")._jdf.queryExecution().toString()
    assert "never to be seen" not in plan
    publishing.publish_battles(battles, "never to be seen", f"{scratch}/out")
    rows = spark.read.parquet(f"{scratch}/out")
    players = player_history(battles)
    assert rows.count() == players.count()
    assert rows.select("player_id").distinct().count() == players.select("tag").distinct().count()
    assert {type_ for _, type_ in rows.dtypes} == {"string", "date", "bigint", "int", "array<bigint>"}
    assert not rows.where("player_id rlike '[^0-9a-f]' or battle_id rlike '[^0-9a-f]'").count()
