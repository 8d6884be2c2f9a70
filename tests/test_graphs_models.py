"""Graph solvers against brute force and their fixed-point equations; models on held-out days."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from battlelake.operators.components import connected_components
from battlelake.plans.battles import distinct_battles
from battlelake.sources import tables


@pytest.fixture(scope="module")
def small(spark, sf0001):
    return tables.battles(spark, sf0001)


@pytest.fixture(scope="module")
def medium(spark, sf001):
    return tables.battles(spark, sf001)


def _card_set(side):
    return {c["id"] for p in side for c in (p["cards"] or []) if c["id"] is not None}


def _brute_pagerank(battles):
    weights = defaultdict(int)
    nodes = set()
    for r in distinct_battles(battles, ["team", "opponent"]).collect():
        t, o = r["team"][0]["crowns"], r["opponent"][0]["crowns"]
        if t is None or o is None or t == o:
            continue
        win, lose = (r["team"], r["opponent"]) if t > o else (r["opponent"], r["team"])
        w, l = _card_set(win), _card_set(lose)
        nodes |= w | l
        for a in l:
            for b in w:
                weights[(a, b)] += 1
    ids = sorted(nodes)
    n = len(ids)
    out = defaultdict(float)
    for (a, _), w in weights.items():
        out[a] += w
    rank = {v: 1.0 / n for v in ids}
    for _ in range(10_000):
        dangling = sum(rank[v] for v in ids if out[v] == 0)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in ids}
        for (a, b), w in weights.items():
            new[b] += 0.85 * rank[a] * w / out[a]
        change = sum(abs(new[v] - rank[v]) for v in ids)
        rank = new
        if change < 1e-13:
            break
    return rank, weights


def test_connected_components_on_made_up_chain(spark):
    # A made-up path graph whose smallest label sits at the far end, plus a separate pair.
    chain = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(12)] + [("x", "y")]
    groups = connected_components(spark.createDataFrame(chain, "a string, b string"))
    labels = {"n00": "n00", "x": "x"} | {r["node"]: r["component"] for r in groups.collect()}
    assert {labels[f"n{i:02d}"] for i in range(13)} == {"n00"}
    assert labels["x"] == labels["y"] == "x"
