"""Column expressions over battle records: times, keys, results, decks.

Everything here is a built-in Spark expression, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Battle time as the API writes it, e.g. 20250307T181502.000Z (UTC).
COMPACT_TIME_REGEX = r"^[0-9]{8}T[0-9]{6}\.[0-9]{3}Z$"
COMPACT_TIME_FORMAT = "yyyyMMdd'T'HHmmss.SSSX"
# ISO form seen in a few records, e.g. 2025-03-07T18:15:02Z.
ISO_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compact_time(battle_time) -> Column:
    """The UTC instant of a compact battle time; null for any other text."""
    s = _c(battle_time)
    return F.when(s.rlike(COMPACT_TIME_REGEX), F.try_to_timestamp(s, F.lit(COMPACT_TIME_FORMAT)))


def iso_time(battle_time) -> Column:
    """The UTC instant of an ISO battle time; null for any other text."""
    s = _c(battle_time)
    return F.when(s.rlike(ISO_TIME_REGEX), F.try_to_timestamp(s, F.lit(ISO_TIME_FORMAT)))


def is_compact_time(battle_time) -> Column:
    """True when the text is a valid compact battle time (never null)."""
    return F.coalesce(compact_time(battle_time).isNotNull(), F.lit(False))


def utc_day(battle_time) -> Column:
    """UTC date of a compact battle time, independent of the session time zone."""
    s = _c(battle_time)
    return F.when(is_compact_time(s), F.try_to_date(F.substring(s, 1, 8), "yyyyMMdd"))


def utc_hour(ts) -> Column:
    """Truncate a timestamp to its UTC hour, independent of the session time zone."""
    seconds = F.unix_seconds(_c(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def side_tags(side) -> Column:
    """Player tags of one side in array order; null entries for null players."""
    return _c(side)["tag"]


def battle_key(battle_time="battleTime", team="team", opponent="opponent") -> Column:
    """battleTime, '|', then every player tag of both sides sorted by code point, joined by ','.

    The key is the same for every copy of a battle: re-fetches, the
    opponent's log with the sides swapped, and repeated rows.
    """
    tags = F.sort_array(F.concat(F.coalesce(side_tags(team), F.array()), F.coalesce(side_tags(opponent), F.array())))
    return F.concat(_c(battle_time), F.lit("|"), F.array_join(tags, ","))


def non_empty(array) -> Column:
    """True when the array is neither null nor empty (never null)."""
    return F.coalesce(F.size(_c(array)) > 0, F.lit(False))


def first_crowns(side) -> Column:
    """Crowns of a side's first player."""
    return F.get(_c(side), 0)["crowns"]


def outcome(own_crowns, other_crowns) -> Column:
    """'win', 'draw' or 'loss' for a side from the two first players' crowns; null if unknown."""
    own, other = _c(own_crowns), _c(other_crowns)
    return (F.when(own > other, F.lit("win"))
            .when(own == other, F.lit("draw"))
            .when(own < other, F.lit("loss")))


def deck_ids(cards) -> Column:
    """Ascending distinct card ids of a player's cards (null ids left out)."""
    return F.sort_array(F.array_distinct(F.array_compact(_c(cards)["id"])))


def card_sequence(side, player_fields: dict[str, Column] | None = None) -> Column:
    """A side's card sequence: each player's cards in order, players in array order.

    Players with null cards add nothing.  Each element is a struct of the
    player's selected fields (``player_fields`` maps name -> function of the
    player) plus ``card``, the card struct.
    """
    fields = player_fields or {}

    def per_player(p):
        return F.transform(p["cards"], lambda c: F.struct(*[f(p).alias(n) for n, f in fields.items()], c.alias("card")))

    players = F.filter(_c(side), lambda p: p["cards"].isNotNull())
    return F.flatten(F.transform(players, per_player))
