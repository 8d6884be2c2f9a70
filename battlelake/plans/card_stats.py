"""Card and deck analytics over distinct battles.

Every query here aggregates player decks of distinct battles.  Aggregations
are partial (map-side) before their shuffle, so hot cards, hot decks and the
hot player never concentrate raw rows in one task.  Totals that normalise a
rate are scalar subqueries or small aggregated tables, and the card catalog is
read through a scalar map of bounded size (one entry per catalog card).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from battlelake.plans.battles import (
    deck_cards,
    decks,
    distinct_battles,
    draw_flag,
    loss_flag,
    player_battles,
    win_flag,
)
from battlelake.sources import tables

DECK_FIELDS = ["arena", "type", "team", "opponent"]


def player_decks(battles: DataFrame) -> DataFrame:
    """Decks of distinct battles: one row per player with non-empty cards, with ``deck`` and ``result``."""
    distinct = distinct_battles(battles, DECK_FIELDS, player_fields=("tag", "crowns", "startingTrophies"))
    return decks(player_battles(distinct, keep=["arena", "type"]))


def _rate(num: str, den: str) -> Column:
    return (F.col(num) / F.col(den)).cast("double")


def card_usage_daily(battles: DataFrame) -> DataFrame:
    """Per (day, card): decks containing the card, their share of the day's decks, and wins."""
    d = player_decks(battles)
    per_day = d.groupBy("day").agg(F.count(F.lit(1)).alias("day_decks"))
    per_card = (deck_cards(d, ["day", "result"]).groupBy("day", "card_id")
                .agg(F.count(F.lit(1)).alias("n_decks"), F.sum(win_flag()).cast("long").alias("n_wins")))
    return (per_card.join(per_day, "day")
            .select("day", "card_id", "n_decks", _rate("n_decks", "day_decks").alias("usage_rate"), "n_wins"))


def card_win_rate(battles: DataFrame) -> DataFrame:
    """Per card id: decks containing it, wins, draws and win rate."""
    d = player_decks(battles)
    return (deck_cards(d, ["result"]).groupBy("card_id")
            .agg(F.count(F.lit(1)).alias("n_decks"), F.sum(win_flag()).cast("long").alias("n_wins"),
                 F.sum(draw_flag()).cast("long").alias("n_draws"))
            .select("card_id", "n_decks", "n_wins", "n_draws", _rate("n_wins", "n_decks").alias("win_rate")))


def _side_card_ids(side: str) -> Column:
    ids = F.flatten(F.transform(F.col(side), lambda p: F.coalesce(F.transform(p["cards"], lambda c: c["id"]), F.array())))
    return F.array_distinct(F.filter(ids, lambda i: i.isNotNull()))


def card_matchup_matrix(battles: DataFrame) -> DataFrame:
    """Per (card, opposing card): encounters over (battle, side) cases and wins of the card's side.

    Each side's distinct cards meet the other side's distinct cards inside one
    battle (at most a few dozen pairs per battle); the pair counts are combined
    map-side, so the shuffle carries at most one row per card pair per task.
    """
    distinct = distinct_battles(battles, ["team", "opponent"], ("id",), ("crowns",))
    t_c, o_c = F.get(F.col("team"), 0)["crowns"], F.get(F.col("opponent"), 0)["crowns"]
    sides = F.array(
        F.struct(_side_card_ids("team").alias("own"), _side_card_ids("opponent").alias("other"), (t_c > o_c).alias("won")),
        F.struct(_side_card_ids("opponent").alias("own"), _side_card_ids("team").alias("other"), (o_c > t_c).alias("won")),
    )
    cases = distinct.select(F.explode(sides).alias("s"))
    pairs = (cases.select(F.explode("s.own").alias("card_id"), F.col("s.other").alias("other"), F.col("s.won").alias("won"))
             .select("card_id", F.explode("other").alias("vs_card_id"), "won"))
    return (pairs.groupBy("card_id", "vs_card_id")
            .agg(F.count(F.lit(1)).alias("n_encounters"), F.sum(F.when(F.col("won"), 1).otherwise(0)).cast("long").alias("n_wins"))
            .withColumn("win_rate", _rate("n_wins", "n_encounters")))


def deck_stats(battles: DataFrame) -> DataFrame:
    """Per distinct deck (ascending card-id list): uses, players, wins, losses, draws, win rate."""
    d = player_decks(battles).select("deck", F.col("player.tag").alias("tag"), "result")
    return (d.groupBy("deck")
            .agg(F.count(F.lit(1)).alias("n_uses"), F.count_distinct("tag").alias("n_players"),
                 F.sum(win_flag()).cast("long").alias("n_wins"), F.sum(loss_flag()).cast("long").alias("n_losses"),
                 F.sum(draw_flag()).cast("long").alias("n_draws"))
            .select("deck", F.size("deck").alias("n_cards"), "n_uses", "n_players", "n_wins", "n_losses", "n_draws",
                    _rate("n_wins", "n_uses").alias("win_rate")))


def top_decks_per_arena(battles: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most used decks of each arena, by uses, then win rate, then the deck's text.

    ``row_number() <= top`` lets Spark insert a per-partition group limit
    before the window's shuffle, so only ``top`` rows per arena and task move.
    """
    d = player_decks(battles).select(F.col("arena.id").alias("arena_id"), F.col("arena.name").alias("arena_name"),
                                     "deck", "result")
    names = d.groupBy("arena_id").agg(F.min("arena_name").alias("arena_name"))
    per_deck = (d.groupBy("arena_id", "deck")
                .agg(F.count(F.lit(1)).alias("n_uses"), F.sum(win_flag()).cast("long").alias("n_wins"))
                .withColumn("win_rate", _rate("n_wins", "n_uses")))
    window = Window.partitionBy("arena_id").orderBy(F.col("n_uses").desc(), F.col("win_rate").desc(),
                                                    F.array_join(F.col("deck"), ",").asc())
    ranked = per_deck.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= top)
    return (ranked.join(names, "arena_id")
            .select("arena_id", "arena_name", "rank", "deck", "n_uses", "n_wins", "win_rate"))


def catalog_map(cards: DataFrame, value: Column) -> Column:
    """A scalar map ``card_id -> value`` over the catalog, evaluated once as a subquery.

    The catalog has one row per card of the game, so the map's size is bounded
    by the game, not by the volume of battles.
    """
    return cards.agg(F.map_from_entries(F.collect_list(F.struct(F.col("card_id"), value)))).scalar()


def top_cards_per_arena(battles: DataFrame, cards: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` cards of each arena by decks including them (ties to the smaller id), with catalog names."""
    d = player_decks(battles).select(F.col("arena.id").alias("arena_id"), "deck", "result")
    per_arena = d.groupBy("arena_id").agg(F.count(F.lit(1)).alias("arena_decks"))
    per_card = deck_cards(d, ["arena_id"]).groupBy("arena_id", "card_id").agg(F.count(F.lit(1)).alias("n_decks"))
    window = Window.partitionBy("arena_id").orderBy(F.col("n_decks").desc(), F.col("card_id").asc())
    ranked = per_card.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= top)
    names = catalog_map(cards, F.col("name"))
    return (ranked.join(per_arena, "arena_id")
            .select("arena_id", "rank", "card_id", F.element_at(names, F.col("card_id")).alias("card_name"), "n_decks",
                    _rate("n_decks", "arena_decks").alias("usage_rate")))


def sorted_pairs(deck: Column) -> Column:
    """All pairs (a, b) with a < b of an ascending distinct array, built inside the row."""
    n = F.size(deck)
    return F.flatten(F.transform(deck, lambda a, i: F.transform(
        F.slice(deck, i + 2, F.greatest(n - i - 1, F.lit(0))), lambda b: F.struct(a.alias("a"), b.alias("b")))))


def card_pair_synergy(battles: DataFrame, min_decks: int = 50) -> DataFrame:
    """Card pairs sharing at least ``min_decks`` decks: count, win rate, support and lift."""
    d = player_decks(battles).select("deck", "result")
    total = d.agg(F.count(F.lit(1))).scalar()
    singles = deck_cards(d).groupBy("card_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (d.select(F.explode(sorted_pairs(F.col("deck"))).alias("p"), "result")
             .groupBy(F.col("p.a").alias("card_a"), F.col("p.b").alias("card_b"))
             .agg(F.count(F.lit(1)).alias("n_decks"), F.sum(win_flag()).cast("long").alias("wins"))
             .where(F.col("n_decks") >= min_decks))
    sa = singles.select(F.col("card_id").alias("card_a"), F.col("n").alias("n_a"))
    sb = singles.select(F.col("card_id").alias("card_b"), F.col("n").alias("n_b"))
    support = F.col("n_decks") / total
    lift = support / ((F.col("n_a") / total) * (F.col("n_b") / total))
    return (pairs.join(sa, "card_a").join(sb, "card_b")
            .select("card_a", "card_b", "n_decks", _rate("wins", "n_decks").alias("win_rate"),
                    support.cast("double").alias("support"), lift.cast("double").alias("lift")))


def card_level_distribution(battles: DataFrame) -> DataFrame:
    """Per (card, level, max level) over every card entry of distinct-battle decks, flagging levels above max."""
    d = player_decks(battles)
    entries = d.select(F.explode("player.cards").alias("c"))
    return (entries.groupBy(F.col("c.id").alias("card_id"), F.col("c.level").alias("level"), F.col("c.maxLevel").alias("max_level"))
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("over_max", F.col("level") > F.col("max_level")))


def deck_elixir_profile(battles: DataFrame, cards: DataFrame) -> DataFrame:
    """Decks bucketed by mean elixir cost (half-point buckets) with results and mean starting trophies.

    The elixir lookup happens inside each deck's row through the bounded
    catalog map, so decks are never exploded and regrouped.
    """
    elixir = catalog_map(cards, F.col("elixir"))
    d = player_decks(battles).withColumn("elixir_map", elixir)
    costs = F.filter(F.transform(F.col("deck"), lambda i: F.element_at(F.col("elixir_map"), i)), lambda e: e.isNotNull())
    known = d.select(F.aggregate(costs, F.lit(0).cast("long"), lambda acc, e: acc + e).alias("total"),
                     F.size(costs).alias("n_known"), "result", F.col("player.startingTrophies").alias("trophies"))
    bucketed = (known.where(F.col("n_known") > 0)
                .withColumn("bucket", (F.floor(2 * F.col("total") / F.col("n_known")) / 2).cast("double")))
    return (bucketed.groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("n_decks"), F.sum(win_flag()).cast("long").alias("n_wins"),
                 F.avg("trophies").alias("mean_trophies"))
            .select("bucket", "n_decks", "n_wins", _rate("n_wins", "n_decks").alias("win_rate"), "mean_trophies"))


WEEK_ORIGIN = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def card_usage_trend_weekly(battles: DataFrame, origin: dt.datetime = WEEK_ORIGIN) -> DataFrame:
    """Per (week, card): decks, usage rate, the previous week's rate (0 if unused) and the change.

    Weeks are 7-day periods from ``origin`` (UTC); the first week present has
    no previous rate.
    """
    origin_s = int(origin.timestamp())
    d = player_decks(battles)
    week = F.floor((F.unix_seconds(F.col("battle_time")) - origin_s) / (7 * 86400)).cast("long")
    dw = d.withColumn("week", week)
    per_week = dw.groupBy("week").agg(F.count(F.lit(1)).alias("week_decks"))
    first_week = per_week.agg(F.min("week")).scalar()
    usage = (deck_cards(dw, ["week"]).groupBy("week", "card_id").agg(F.count(F.lit(1)).alias("n_decks"))
             .join(per_week, "week").withColumn("usage_rate", _rate("n_decks", "week_decks")))
    prev = usage.select((F.col("week") + 1).alias("week"), "card_id", F.col("usage_rate").alias("prev_used_rate"))
    joined = usage.join(prev, ["week", "card_id"], "left")
    prev_rate = F.when(F.col("week") == first_week, F.lit(None).cast("double")).otherwise(F.coalesce("prev_used_rate", F.lit(0.0)))
    week_start = F.date_add(F.lit(origin.date()), (F.col("week") * 7).cast("int"))
    return joined.select(week_start.alias("week_start"), "card_id", "n_decks", "usage_rate", prev_rate.alias("prev_rate"),
                         (F.col("usage_rate") - prev_rate).alias("change"))


def card_rarity_usage_daily(battles: DataFrame, cards: DataFrame) -> DataFrame:
    """Per (day, rarity): decks holding a card of that rarity, their share and wins, and cards per deck.

    Rarities come from the catalog through a bounded scalar map, so each
    deck's per-rarity counts are formed inside its row; one partial
    aggregation then combines them.  Cards missing from the catalog have no
    rarity and are left out.  ``mean_cards`` averages a rarity's distinct
    cards over all of the day's decks.
    """
    d = player_decks(battles)
    per_day = d.groupBy("day").agg(F.count(F.lit(1)).alias("day_decks"))
    d = d.withColumn("rarity_of", catalog_map(cards, F.col("rarity")))
    rarities = F.filter(F.transform("deck", lambda i: F.try_element_at(F.col("rarity_of"), i)), lambda r: r.isNotNull())
    counted = F.transform(F.array_distinct(rarities), lambda r: F.struct(
        r.alias("rarity"), F.size(F.filter(rarities, lambda x: x == r)).alias("n_cards")))
    per_rarity = (d.select("day", "result", F.explode(counted).alias("r"))
                  .groupBy("day", F.col("r.rarity").alias("rarity"))
                  .agg(F.count(F.lit(1)).alias("n_decks"), F.sum("r.n_cards").alias("cards"),
                       F.sum(win_flag()).cast("long").alias("n_wins")))
    return (per_rarity.join(per_day, "day")
            .select("day", "rarity", "n_decks", _rate("n_decks", "day_decks").alias("usage_rate"),
                    _rate("cards", "day_decks").alias("mean_cards"), "n_wins", _rate("n_wins", "n_decks").alias("win_rate")))


def card_usage_by_trophy_band(battles: DataFrame, band_width: int = 1000) -> DataFrame:
    """Per (trophy band, card): decks including it, usage within the band, win rate of those decks."""
    d = player_decks(battles).where(F.col("player.startingTrophies").isNotNull())
    banded = d.withColumn("band", (F.floor(F.col("player.startingTrophies") / band_width) * band_width).cast("long"))
    per_band = banded.groupBy("band").agg(F.count(F.lit(1)).alias("band_decks"))
    per_card = (deck_cards(banded, ["band", "result"]).groupBy("band", "card_id")
                .agg(F.count(F.lit(1)).alias("n_decks"), F.sum(win_flag()).cast("long").alias("wins")))
    return (per_card.join(per_band, "band")
            .select("band", "card_id", "n_decks", _rate("n_decks", "band_decks").alias("usage_rate"),
                    _rate("wins", "n_decks").alias("win_rate")))


def run_card_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    return card_usage_daily(tables.battles(spark, root))


def run_card_win_rate(spark: SparkSession, root: str) -> DataFrame:
    return card_win_rate(tables.battles(spark, root))


def run_card_matchup_matrix(spark: SparkSession, root: str) -> DataFrame:
    return card_matchup_matrix(tables.battles(spark, root))


def run_deck_stats(spark: SparkSession, root: str) -> DataFrame:
    return deck_stats(tables.battles(spark, root))


def run_top_decks_per_arena(spark: SparkSession, root: str) -> DataFrame:
    return top_decks_per_arena(tables.battles(spark, root))


def run_top_cards_per_arena(spark: SparkSession, root: str) -> DataFrame:
    return top_cards_per_arena(tables.battles(spark, root), tables.cards(spark, root))


def run_card_pair_synergy(spark: SparkSession, root: str) -> DataFrame:
    return card_pair_synergy(tables.battles(spark, root))


def run_card_level_distribution(spark: SparkSession, root: str) -> DataFrame:
    return card_level_distribution(tables.battles(spark, root))


def run_deck_elixir_profile(spark: SparkSession, root: str) -> DataFrame:
    return deck_elixir_profile(tables.battles(spark, root), tables.cards(spark, root))


def run_card_rarity_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    return card_rarity_usage_daily(tables.battles(spark, root), tables.cards(spark, root))


def run_card_usage_trend_weekly(spark: SparkSession, root: str) -> DataFrame:
    return card_usage_trend_weekly(tables.battles(spark, root))


def run_card_usage_by_trophy_band(spark: SparkSession, root: str) -> DataFrame:
    return card_usage_by_trophy_band(tables.battles(spark, root))
