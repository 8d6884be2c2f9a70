"""Components of small link tables against a plain union-find."""

from __future__ import annotations

import random

import pytest

from battlelake.operators.components import connected_components


def plain(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {x: find(x) for x in root if find(x) != x}


@pytest.mark.parametrize("links", [
    [],
    [(1, 1), (None, 2), (3, None)],
    [(i, i + 1) for i in range(60)],
    [(0, i) for i in range(1, 50)] + [(100, i) for i in range(101, 120)],
    [(random.Random(5).randrange(1000) + i % 7, i) for i in range(80)] + [(5, 4), (5, 4)],
])
def test_matches_union_find(spark, links):
    df = spark.createDataFrame(links, "a bigint, b bigint")
    assert {r.node: r.component for r in connected_components(df).collect()} == plain(links)
