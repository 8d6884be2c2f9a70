"""Approximate statistics stay within their stated bounds of the exact values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from battlelake.functions.battle import deck_ids, is_compact_time, non_empty, utc_day
from battlelake.plans import approx
from battlelake.plans.battles import distinct_battles, player_battles
from battlelake.sources import tables


@pytest.fixture(scope="module")
def battles(spark, sf001):
    return tables.battles(spark, sf001)


def _players(df):
    return F.explode(F.concat(F.coalesce(F.col("team"), F.array()), F.coalesce(F.col("opponent"), F.array())))


def test_distinct_players_within_two_percent(battles):
    got = {r["day"]: r["approx_players"] for r in approx.approx_distinct_players(battles).collect()}
    exact = {r["day"]: r["n"] for r in (
        battles.where(is_compact_time(F.col("battleTime")))
        .select(utc_day(F.col("battleTime")).alias("day"), _players(battles).alias("p"))
        .groupBy("day").agg(F.count_distinct("p.tag").alias("n")).collect())}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.02 * n, (day, got[day], n)


def test_distinct_decks_within_three_percent(battles):
    got = {r["arena_id"]: r["approx_decks"] for r in approx.approx_distinct_decks(battles).collect()}
    exact = {r["arena_id"]: r["n"] for r in (
        battles.where(F.col("battleTime").isNotNull())
        .select(F.col("arena.id").alias("arena_id"), _players(battles).alias("p"))
        .where(non_empty(F.col("p.cards")))
        .groupBy("arena_id").agg(F.count_distinct(deck_ids(F.col("p.cards"))).alias("n")).collect())}
    assert got.keys() == exact.keys()
    for arena, n in exact.items():
        assert abs(got[arena] - n) <= 0.03 * n, (arena, got[arena], n)


def test_trophy_quantiles_within_one_percent_of_rank(battles):
    got = {r["arena_id"]: r for r in approx.approx_trophy_quantiles(battles).collect()}
    d = distinct_battles(battles, ["arena", "team", "opponent"])
    values = (player_battles(d, keep=["arena"])
              .select(F.col("arena.id").alias("arena_id"), F.col("player.startingTrophies").alias("t"))
              .where(F.col("t").isNotNull())
              .groupBy("arena_id").agg(F.sort_array(F.collect_list("t")).alias("v")).collect())
    assert got.keys() == {r["arena_id"] for r in values}
    for r in values:
        v, n = r["v"], len(r["v"])
        row = got[r["arena_id"]]
        assert row["n"] == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            value = row[name]
            assert value in v
            lowest = v.index(value) + 1
            highest = n - v[::-1].index(value)
            target = math.ceil(q * n)
            assert lowest - 0.01 * n <= target <= highest + 0.01 * n, (r["arena_id"], name, value, target)


def test_heavy_players_bounds(battles):
    tags = battles.select(_players(battles).alias("p")).select(F.col("p.tag").alias("tag"))
    exact = {r["tag"]: r["n"] for r in tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    got = {r["tag"]: r["approx_count"] for r in approx.approx_heavy_players(battles).collect()}
    for tag, n in exact.items():
        if n >= 0.005 * total:
            assert tag in got, tag
        if n < 0.004 * total:
            assert tag not in got, tag
    for tag, c in got.items():
        assert exact[tag] - 0.001 * total <= c <= exact[tag], (tag, c, exact[tag])


def test_heavy_players_summary_merges_tasks(spark):
    # Made-up tags for the test: one heavy tag spread over many tasks plus a tail of light ones.
    rows = [("#HEAVY",)] * 3000 + [(f"#T{i}",) for i in range(7000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "tag string").repartition(8)
    summaries = df.mapInPandas(approx._misra_gries(100), approx.HEAVY_SCHEMA)
    merged = {r["tag"]: r["c"] for r in summaries.groupBy("tag").agg(F.sum("approx_count").alias("c")).collect()}
    assert 3000 - len(rows) / 100 <= merged["#HEAVY"] <= 3000


def test_card_usage_sample_within_bound(battles):
    got = {r["card_id"]: r["est_rate"] for r in approx.approx_card_usage_sample(battles).collect()}
    decks = battles.select(_players(battles).alias("p")).where(non_empty(F.col("p.cards"))).select(deck_ids(F.col("p.cards")).alias("deck"))
    n = decks.count()
    exact = {r["card_id"]: r["c"] / n for r in decks.select(F.explode("deck").alias("card_id")).groupBy("card_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    common = [c for c, rate in exact.items() if rate >= 0.05]
    assert common
    for card in common:
        assert abs(got[card] - exact[card]) <= 0.015, (card, got.get(card), exact[card])
