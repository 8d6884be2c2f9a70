"""Data-quality checks on parsed battle records and the card catalog.

Checks run over every record (repeats included) and are computed inside each
record's row before a small aggregation by day and rule, so they cost one
pass over the data and a tiny shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from battlelake.functions.battle import battle_key, compact_time, is_compact_time, iso_time, non_empty
from battlelake.plans.card_stats import catalog_map
from battlelake.sources import tables

RULES = ["bad_time", "empty_side", "crowns_range", "level_above_max", "deck_size", "unknown_card"]
DECK_SIZE = 8


def _players(side: str) -> Column:
    return F.coalesce(F.col(side), F.array())


def _count(array: Column, predicate) -> Column:
    return F.size(F.filter(array, predicate))


def validate_battles(battles: DataFrame, cards: DataFrame) -> DataFrame:
    """Per (extraction day, rule): records breaking the rule and the players or cards breaking it.

    Every day present gets all six rules, with zeros when clean.
    """
    known = catalog_map(cards, F.lit(True))
    staged = battles.withColumn("known_ids", known)
    players = F.concat(_players("team"), _players("opponent"))
    all_cards = F.flatten(F.transform(players, lambda p: F.coalesce(p["cards"], F.array())))
    boat = F.col("type") == "boatRaid"
    team_defends = boat & (F.col("boatBattleSide") == "defender")
    opp_defends = boat & (F.col("boatBattleSide") == "attacker")

    def bad_deck(p, defending: Column) -> Column:
        size = F.size(p["cards"])
        empty_ok = defending & (size == 0)
        return p["cards"].isNull() | ((size != DECK_SIZE) & ~F.coalesce(empty_ok, F.lit(False)))

    bad_decks = (_count(_players("team"), lambda p: bad_deck(p, team_defends))
                 + _count(_players("opponent"), lambda p: bad_deck(p, opp_defends)))
    bad_time = ~is_compact_time(F.col("battleTime"))
    empty_side = ~(non_empty(F.col("team")) & non_empty(F.col("opponent")))
    crowns_bad = _count(players, lambda p: p["crowns"].isNull() | (p["crowns"] < 0) | (p["crowns"] > 3))
    over_max = _count(all_cards, lambda c: c["level"] > c["maxLevel"])
    unknown = _count(all_cards, lambda c: c["id"].isNotNull() & F.element_at(F.col("known_ids"), c["id"]).isNull())

    def rule(name: str, items: Column) -> Column:
        return F.struct(F.lit(name).alias("rule"), items.cast("long").alias("items"))

    def flag(b: Column) -> Column:
        return F.when(b, 1).otherwise(0)

    checks = F.array(
        rule("bad_time", flag(bad_time)), rule("empty_side", flag(empty_side)), rule("crowns_range", crowns_bad),
        rule("level_above_max", over_max), rule("deck_size", bad_decks), rule("unknown_card", unknown))
    per_rule = staged.select("extracted_at", F.explode(checks).alias("c"))
    return (per_rule.groupBy("extracted_at", F.col("c.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("c.items") > 0, 1).otherwise(0)).cast("long").alias("n_records"),
                 F.sum("c.items").cast("long").alias("n_items")))


def card_catalog_check(battles: DataFrame, cards: DataFrame) -> DataFrame:
    """Card (id, name, max level) combinations seen in battles that are unknown to or disagree with the catalog."""
    players = F.concat(_players("team"), _players("opponent"))
    entries = battles.select(compact_time(F.col("battleTime")).alias("t"),
                             F.explode(F.flatten(F.transform(players, lambda p: F.coalesce(p["cards"], F.array())))).alias("c"))
    seen = (entries.where(F.col("c.id").isNotNull())
            .groupBy(F.col("c.id").alias("card_id"), F.col("c.name").alias("name"), F.col("c.maxLevel").alias("max_level"))
            .agg(F.count(F.lit(1)).alias("n_uses"), F.min("t").alias("first_seen")))
    catalog = cards.select("card_id", F.col("name").alias("cat_name"), F.col("max_level").alias("cat_max"))
    joined = seen.join(catalog, "card_id", "left")
    issue = (F.when(F.col("cat_name").isNull() & F.col("cat_max").isNull(), F.lit("unknown_id"))
             .when(~F.col("name").eqNullSafe(F.col("cat_name")), F.lit("name_mismatch"))
             .when(~F.col("max_level").eqNullSafe(F.col("cat_max")), F.lit("max_level_mismatch")))
    return (joined.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("card_id", "name", "max_level", "issue", "n_uses", "first_seen"))


def battle_time_normalize(battles: DataFrame) -> DataFrame:
    """Per distinct battle-time text: its UTC instant, its form (compact, iso or invalid) and record count."""
    grouped = battles.groupBy("battleTime").agg(F.count(F.lit(1)).alias("n_records"))
    compact, iso = compact_time(F.col("battleTime")), iso_time(F.col("battleTime"))
    form = F.when(compact.isNotNull(), F.lit("compact")).when(iso.isNotNull(), F.lit("iso")).otherwise(F.lit("invalid"))
    return grouped.select("battleTime", F.coalesce(compact, iso).alias("battle_time"), form.alias("form"), "n_records")


def counted_records(battles: DataFrame) -> DataFrame:
    """Records with a battle time and two non-empty sides, with their battle key."""
    return (battles.where(F.col("battleTime").isNotNull() & non_empty(F.col("team")) & non_empty(F.col("opponent")))
            .withColumn("battle_key", battle_key()))


def battle_dedup(battles: DataFrame) -> DataFrame:
    """One row per battle key: copies seen, files seen and the first file that carried it."""
    recs = counted_records(battles)
    return recs.groupBy("battle_key").agg(
        F.first(compact_time(F.col("battleTime"))).alias("battle_time"),
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("source_file").alias("n_files"),
        F.min("file_time").alias("first_file_time"),
        F.min_by("source_file", F.struct("file_time", "source_file")).alias("first_source_file"))


def new_battles_per_fetch(battles: DataFrame) -> DataFrame:
    """Per fetched file: records, distinct battles, and battles its owner had not fetched before.

    Keyed by (owner, battle) rather than by owner alone, so the hot player's
    fetches spread over many tasks.
    """
    recs = counted_records(battles).withColumn("owner", F.get(F.col("team"), 0)["tag"])
    files = recs.groupBy("source_file").agg(
        F.min("owner").alias("owner_tag"), F.min("file_time").alias("file_time"), F.count(F.lit(1)).alias("n_records"))
    keys = recs.select("source_file", "battle_key").distinct().join(files, "source_file")
    first = keys.groupBy("owner_tag", "battle_key").agg(F.min("file_time").alias("first_time"))
    flagged = keys.join(first, ["owner_tag", "battle_key"]).withColumn("is_new", F.col("file_time") <= F.col("first_time"))
    per_file = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_battles"), F.sum(F.when(F.col("is_new"), 1).otherwise(0)).cast("long").alias("n_new"))
    return files.join(per_file, "source_file").select("source_file", "owner_tag", "file_time", "n_records", "n_battles", "n_new")


def run_validate_battles(spark: SparkSession, root: str) -> DataFrame:
    return validate_battles(tables.battles(spark, root), tables.cards(spark, root))


def run_card_catalog_check(spark: SparkSession, root: str) -> DataFrame:
    return card_catalog_check(tables.battles(spark, root), tables.cards(spark, root))


def run_battle_time_normalize(spark: SparkSession, root: str) -> DataFrame:
    return battle_time_normalize(tables.battles(spark, root))


def run_battle_dedup(spark: SparkSession, root: str) -> DataFrame:
    return battle_dedup(tables.battles(spark, root))


def run_new_battles_per_fetch(spark: SparkSession, root: str) -> DataFrame:
    return new_battles_per_fetch(tables.battles(spark, root))
