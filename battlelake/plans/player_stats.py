"""Player, clan and pairing analytics.

Per-player aggregates use partial aggregation.  Per-player sequences
(progression, sessions, streaks, deck switches, name and clan histories) use
:func:`battlelake.operators.sequence.ordered_scan`, which splits each
player's history into hourly buckets, so the hot player never lands in one
task.  Pair statistics are formed inside each battle's row (a battle holds at
most two players a side).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from battlelake.functions.battle import battle_key, compact_time, deck_ids, is_compact_time, non_empty
from battlelake.operators.sequence import hour_bucket, ordered_scan
from battlelake.plans.battles import distinct_battles, draw_flag, loss_flag, player_battles, win_flag
from battlelake.sources import tables

def seq_order() -> list[Column]:
    """Order of a player's battles: battle time, then battle key."""
    return [F.col("battle_time"), F.col("battle_key")]


def _player_rows(battles: DataFrame, fields: Mapping[str, str], card_fields: Sequence[str] = ()) -> DataFrame:
    """Player-battles of distinct battles with the player's tag and ``fields`` (column name -> field) at top level.

    Only these fields, and of the cards only ``card_fields`` (none: no column ``cards``), take part in the search
    for distinct battles, which sorts whole records.
    """
    wanted = {"tag": "tag", **fields}
    pb = player_battles(distinct_battles(battles, ["team", "opponent"], card_fields, sorted({"crowns", *wanted.values()})))
    if card_fields:
        wanted["cards"] = "cards"
    return pb.select("battle_key", "battle_time", "day", "side", "pos", "result",
                     *[F.col(f"player.{field}").alias(name) for name, field in wanted.items()])


def appearances(battles: DataFrame) -> DataFrame:
    """Every player of both sides of every record with a compact battle time (copies included)."""
    src = battles.where(is_compact_time(F.col("battleTime")))
    entries = F.concat(F.coalesce(F.col("team"), F.array()), F.coalesce(F.col("opponent"), F.array()))
    both = non_empty(F.col("team")) & non_empty(F.col("opponent"))
    return (src.select(compact_time(F.col("battleTime")).alias("battle_time"), battle_key().alias("battle_key"),
                       both.alias("both_sides"), F.explode(entries).alias("p"))
            .select("battle_time", "battle_key", "both_sides", F.col("p.tag").alias("tag"), F.col("p.name").alias("name"),
                    F.col("p.clan").alias("clan"), F.col("p.startingTrophies").alias("starting_trophies")))


def player_daily_summary(battles: DataFrame) -> DataFrame:
    """Per (player, UTC day): battles, results, crowns, net trophy change and trophies after the last battle."""
    rows = _player_rows(battles, {"crowns": "crowns", "starting_trophies": "startingTrophies", "trophy_change": "trophyChange"})
    both = F.col("starting_trophies").isNotNull() & F.col("trophy_change").isNotNull()
    return (rows.groupBy("tag", "day").agg(
        F.count(F.lit(1)).alias("n_battles"), F.sum(win_flag()).cast("long").alias("n_wins"),
        F.sum(loss_flag()).cast("long").alias("n_losses"), F.sum(draw_flag()).cast("long").alias("n_draws"),
        F.sum("crowns").alias("crowns"), F.sum("trophy_change").alias("trophy_change"),
        F.max_by(F.when(both, F.col("starting_trophies") + F.col("trophy_change")),
                 F.when(both, F.struct("battle_time", "battle_key"))).alias("last_trophies")))


def player_trophy_progression(battles: DataFrame) -> DataFrame:
    """Each player's ranked battles in order with running trophy change and trophies after each."""
    rows = _player_rows(battles, {"starting_trophies": "startingTrophies", "trophy_change": "trophyChange"}).where(F.col("trophy_change").isNotNull())
    scanned = ordered_scan(rows, "tag", hour_bucket(F.col("battle_time")), seq_order(),
                           sums={"running_change": F.col("trophy_change")}, index="seq")
    return scanned.select("tag", "battle_key", "battle_time", "seq", "starting_trophies", "trophy_change",
                          "running_change", (F.col("starting_trophies") + F.col("trophy_change")).alias("trophies_after"))


def player_sessions(battles: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Play sessions: a new session starts after an idle gap longer than ``gap_minutes``."""
    rows = _player_rows(battles, {"trophy_change": "trophyChange"})
    bucket = hour_bucket(F.col("battle_time"))
    with_prev = ordered_scan(rows, "tag", bucket, seq_order(), previous={"prev_time": F.col("battle_time")})
    gap = F.unix_micros(F.col("battle_time")) - F.unix_micros(F.col("prev_time"))
    starts = with_prev.withColumn("starts", F.when(~F.col("prev_exists") | (gap > gap_minutes * 60 * 1_000_000), 1).otherwise(0))
    numbered = ordered_scan(starts.drop("prev_time", "prev_exists"), "tag", bucket, seq_order(),
                            sums={"session_no": F.col("starts")})
    return (numbered.groupBy("tag", "session_no").agg(
        F.min("battle_time").alias("session_start"), F.max("battle_time").alias("session_end"),
        F.count(F.lit(1)).alias("n_battles"), F.sum(win_flag()).cast("long").alias("n_wins"),
        F.coalesce(F.sum("trophy_change"), F.lit(0)).cast("long").alias("net_trophies"))
        .drop("session_no"))


def player_win_streaks(battles: DataFrame) -> DataFrame:
    """Longest and current winning streak of each player over its battles in order."""
    rows = _player_rows(battles, {}).withColumn("is_win", F.col("result") == "win")
    runs = ordered_scan(rows, "tag", hour_bucket(F.col("battle_time")), seq_order(),
                        sums={"run": F.when(F.col("is_win"), 0).otherwise(1)})
    streaks = (runs.where("is_win").groupBy("tag", "run")
               .agg(F.count(F.lit(1)).alias("length"), F.min("battle_time").alias("start")))
    best = streaks.groupBy("tag").agg(
        F.min_by(F.struct("length", "start"), F.struct((-F.col("length")).alias("l"), F.col("start"))).alias("best"))
    last = runs.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_battles"),
        F.max_by(F.struct("run", "is_win"), F.struct("battle_time", "battle_key")).alias("last"))
    current = streaks.select("tag", F.col("run").alias("last_run"), F.col("length").alias("current_len"))
    joined = (last.join(best, "tag", "left")
              .join(current, (last["tag"] == current["tag"]) & (F.col("last.run") == F.col("last_run")), "left")
              .select(last["tag"].alias("tag"), "n_battles", "best", "last", "current_len"))
    return joined.select(
        "tag", "n_battles",
        F.coalesce(F.col("best.length"), F.lit(0)).cast("long").alias("longest_streak"),
        F.col("best.start").alias("longest_start"),
        F.when(F.col("last.is_win"), F.col("current_len")).otherwise(F.lit(0)).cast("long").alias("current_streak"))


def _history(rows: DataFrame, value: Column, tie: Column, extra: dict[str, Column]) -> DataFrame:
    """Runs of equal ``value`` per tag over appearances ordered by time then ``tie`` (nulls first).

    ``tie`` must be a function of ``value``.  Appearances of a tag with equal
    time and value are adjacent in that order, so they are first collapsed
    into one counted row (map-side, which also folds copies of a battle); the
    remaining order is total, and both scans see the same sequence.
    """
    staged = (rows.withColumn("_value", value).withColumn("_tie", tie)
              .groupBy("tag", "battle_time", "_value", "_tie")
              .agg(F.count(F.lit(1)).alias("_n"), *[F.max(col).alias(name) for name, col in extra.items()]))
    order = [F.col("battle_time"), F.col("_tie")]
    bucket = hour_bucket(F.col("battle_time"))
    with_prev = ordered_scan(staged, "tag", bucket, order, previous={"_prev_value": F.col("_value")})
    changed = ~F.col("prev_exists") | ~F.col("_prev_value").eqNullSafe(F.col("_value"))
    flagged = with_prev.withColumn("_change", F.when(changed, 1).otherwise(0)).drop("_prev_value", "prev_exists")
    numbered = ordered_scan(flagged, "tag", bucket, order, sums={"_run": F.col("_change")})
    order_struct = F.struct(F.col("battle_time"), F.col("_tie"))
    runs = numbered.groupBy("tag", "_run").agg(
        F.first("_value", ignorenulls=False).alias("_value"),
        F.min("battle_time").alias("valid_from"),
        F.sum("_n").alias("n_appearances"),
        *[F.max_by(name, order_struct).alias(name) for name in extra])
    # The next run's start comes from the same bucketed scan run backwards
    # (descending run number), so a tag with very many runs stays spread out.
    backwards = ordered_scan(runs, "tag", -hour_bucket(F.col("valid_from")), [-F.col("_run")],
                             previous={"valid_to": F.col("valid_from")})
    return backwards.withColumn("is_current", ~F.col("prev_exists")).drop("prev_exists")


def player_name_history(battles: DataFrame) -> DataFrame:
    """Display-name periods of every player, compared exactly, from all appearances."""
    rows = appearances(battles)
    runs = _history(rows, F.col("name"), F.col("name"), {})
    return runs.select("tag", F.col("_value").alias("name"), "valid_from", "valid_to", "n_appearances")


def clan_membership_history(battles: DataFrame) -> DataFrame:
    """Clan membership periods of every player (no clan is a period too), as a slowly changing history."""
    rows = appearances(battles).withColumn("clan_tag", F.col("clan.tag")).withColumn("clan_name", F.col("clan.name"))
    runs = _history(rows, F.col("clan_tag"), F.col("clan_tag"), {"clan_name": F.col("clan_name")})
    return runs.select("tag", F.col("_value").alias("clan_tag"), "clan_name", "valid_from", "valid_to", "n_appearances",
                       "is_current")


def player_profile_latest(battles: DataFrame) -> DataFrame:
    """Latest name, clan and trophies of every player, and its number of distinct battles."""
    rows = appearances(battles)
    latest = F.struct("battle_time", "battle_key")
    return rows.groupBy("tag").agg(
        F.max_by(F.struct("name", F.col("clan.tag").alias("clan_tag"), F.col("clan.name").alias("clan_name")), latest).alias("p"),
        F.max("battle_time").alias("last_battle_time"),
        F.max_by("starting_trophies", F.when(F.col("starting_trophies").isNotNull(), latest)).alias("last_starting_trophies"),
        F.count_distinct(F.when(F.col("both_sides"), F.col("battle_key"))).alias("n_battles"),
    ).select("tag", "p.name", "p.clan_tag", "p.clan_name", "last_battle_time", "last_starting_trophies", "n_battles")


def deck_change_events(battles: DataFrame) -> DataFrame:
    """Per (player, day): battles, deck switches from the previous battle (across days too), distinct decks."""
    rows = _player_rows(battles, {}, ("id",)).where(non_empty(F.col("cards"))).withColumn("deck", deck_ids(F.col("cards")))
    scanned = ordered_scan(rows, "tag", hour_bucket(F.col("battle_time")), seq_order(), previous={"prev_deck": F.col("deck")})
    switch = F.col("prev_exists") & (F.col("prev_deck") != F.col("deck"))
    return (scanned.groupBy("tag", "day").agg(
        F.count(F.lit(1)).alias("n_battles"),
        F.sum(F.when(switch, 1).otherwise(0)).cast("long").alias("n_switches"),
        F.count_distinct("deck").alias("n_decks")))


def clan_activity_daily(battles: DataFrame) -> DataFrame:
    """Per (clan, day): most seen clan name, members playing, battles, wins and trophy change."""
    rows = (_player_rows(battles, {"clan": "clan", "trophy_change": "trophyChange"}).where(F.col("clan").isNotNull() & F.col("clan.tag").isNotNull())
            .withColumn("clan_tag", F.col("clan.tag")).withColumn("clan_name", F.col("clan.name")))
    names = (rows.groupBy("clan_tag", "day", "clan_name").agg(F.count(F.lit(1)).alias("seen"))
             .groupBy("clan_tag", "day")
             .agg(F.min_by("clan_name", F.struct((-F.col("seen")).alias("s"), F.col("clan_name"))).alias("clan_name")))
    stats = rows.groupBy("clan_tag", "day").agg(
        F.count_distinct("tag").alias("n_members"), F.count(F.lit(1)).alias("n_battles"),
        F.sum(win_flag()).cast("long").alias("n_wins"),
        F.coalesce(F.sum("trophy_change"), F.lit(0)).cast("long").alias("trophy_change"))
    return stats.join(names, ["clan_tag", "day"]).select(
        "clan_tag", "day", "clan_name", "n_members", "n_battles", "n_wins", "trophy_change")


def trophy_leaderboard_daily(battles: DataFrame, top: int = 100) -> DataFrame:
    """Daily top ``top`` players by net trophies (ties: more battles, then smaller tag)."""
    rows = _player_rows(battles, {"name": "name", "trophy_change": "trophyChange"})
    ranked_rows = rows.where(F.col("trophy_change").isNotNull())
    per_tag = ranked_rows.groupBy("day", "tag").agg(
        F.sum("trophy_change").alias("net"), F.count(F.lit(1)).alias("n_battles"))
    names = rows.groupBy("day", "tag").agg(F.max_by("name", F.struct("battle_time", "battle_key")).alias("name"))
    window = Window.partitionBy("day").orderBy(F.col("net").desc(), F.col("n_battles").desc(), F.col("tag").asc())
    top_rows = per_tag.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= top)
    return top_rows.join(names, ["day", "tag"]).select("day", "rank", "tag", "name", "net", "n_battles")


def player_head_to_head(battles: DataFrame) -> DataFrame:
    """Per pair of players who met on opposite sides: battles and wins of each (tag_a < tag_b)."""
    distinct = distinct_battles(battles, ["team", "opponent"], (), ("tag", "crowns"))
    t_c, o_c = F.get(F.col("team"), 0)["crowns"], F.get(F.col("opponent"), 0)["crowns"]
    team_result = F.when(t_c > o_c, F.lit(1)).when(t_c < o_c, F.lit(-1)).when(t_c == o_c, F.lit(0))
    meets = F.flatten(F.transform(F.col("team"), lambda t: F.transform(
        F.col("opponent"), lambda o: F.struct(t["tag"].alias("t"), o["tag"].alias("o")))))
    pairs = distinct.select(team_result.alias("r"), F.explode(meets).alias("m"))
    a_is_team = F.col("m.t") < F.col("m.o")
    a_result = F.when(a_is_team, F.col("r")).otherwise(-F.col("r"))
    keyed = pairs.select(F.least("m.t", "m.o").alias("tag_a"), F.greatest("m.t", "m.o").alias("tag_b"), a_result.alias("ra"))
    return keyed.groupBy("tag_a", "tag_b").agg(
        F.count(F.lit(1)).alias("n_battles"),
        F.sum(F.when(F.col("ra") == 1, 1).otherwise(0)).cast("long").alias("wins_a"),
        F.sum(F.when(F.col("ra") == -1, 1).otherwise(0)).cast("long").alias("wins_b"),
        F.sum(F.when(F.col("ra") == 0, 1).otherwise(0)).cast("long").alias("draws"))


def duo_partner_stats(battles: DataFrame) -> DataFrame:
    """Per teammate pair of two-versus-two battles: battles, wins, draws, win rate, first and last played."""
    distinct = distinct_battles(battles.where("size(team) = 2 and size(opponent) = 2"), ["team", "opponent"], (), ("tag", "crowns"))
    t_c, o_c = F.get(F.col("team"), 0)["crowns"], F.get(F.col("opponent"), 0)["crowns"]

    def pair(side: str, own: Column, other: Column) -> Column:
        a, b = F.get(F.col(side), 0)["tag"], F.get(F.col(side), 1)["tag"]
        return F.struct(F.least(a, b).alias("tag_a"), F.greatest(a, b).alias("tag_b"),
                        (own > other).alias("won"), (own == other).alias("draw"))

    sides = distinct.select("battle_time", F.explode(F.array(pair("team", t_c, o_c), pair("opponent", o_c, t_c))).alias("s"))
    return (sides.groupBy(F.col("s.tag_a").alias("tag_a"), F.col("s.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("n_battles"),
        F.sum(F.when(F.col("s.won"), 1).otherwise(0)).cast("long").alias("n_wins"),
        F.sum(F.when(F.col("s.draw"), 1).otherwise(0)).cast("long").alias("n_draws"),
        F.min("battle_time").alias("first_played"), F.max("battle_time").alias("last_played"))
        .select("tag_a", "tag_b", "n_battles", "n_wins", "n_draws",
                (F.col("n_wins") / F.col("n_battles")).cast("double").alias("win_rate"), "first_played", "last_played"))


def run_player_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return player_daily_summary(tables.battles(spark, root))


def run_player_trophy_progression(spark: SparkSession, root: str) -> DataFrame:
    return player_trophy_progression(tables.battles(spark, root))


def run_player_sessions(spark: SparkSession, root: str) -> DataFrame:
    return player_sessions(tables.battles(spark, root))


def run_player_win_streaks(spark: SparkSession, root: str) -> DataFrame:
    return player_win_streaks(tables.battles(spark, root))


def run_player_name_history(spark: SparkSession, root: str) -> DataFrame:
    return player_name_history(tables.battles(spark, root))


def run_clan_membership_history(spark: SparkSession, root: str) -> DataFrame:
    return clan_membership_history(tables.battles(spark, root))


def run_player_profile_latest(spark: SparkSession, root: str) -> DataFrame:
    return player_profile_latest(tables.battles(spark, root))


def run_deck_change_events(spark: SparkSession, root: str) -> DataFrame:
    return deck_change_events(tables.battles(spark, root))


def run_clan_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    return clan_activity_daily(tables.battles(spark, root))


def run_trophy_leaderboard_daily(spark: SparkSession, root: str) -> DataFrame:
    return trophy_leaderboard_daily(tables.battles(spark, root))


def run_player_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return player_head_to_head(tables.battles(spark, root))


def run_duo_partner_stats(spark: SparkSession, root: str) -> DataFrame:
    return duo_partner_stats(tables.battles(spark, root))
