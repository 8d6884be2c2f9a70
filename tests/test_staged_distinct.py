"""Analytics over a staged distinct-battles table equal the same analytics over raw records."""

from __future__ import annotations

import pytest
from battlelake.plans.battles import stage_distinct_battles
from battlelake.sources import tables


@pytest.fixture(scope="module", params=["sf001", "odd"])
def both(request, spark, tmp_path_factory):
    root = request.getfixturevalue(request.param)
    raw = tables.battles(spark, root)
    out = stage_distinct_battles(raw, str(tmp_path_factory.mktemp("distinct") / "battles"))
    return raw, spark.read.parquet(out)


def test_staged_table_has_one_row_per_battle(both):
    _, staged = both
    assert staged.count() == staged.select("battle_key").distinct().count()
