"""Column expressions for the battle-log domain."""

from battlelake.functions.battle import (  # re-exported for convenience
    battle_key,
    card_sequence,
    compact_time,
    deck_ids,
    first_crowns,
    is_compact_time,
    iso_time,
    non_empty,
    outcome,
    side_tags,
    utc_day,
    utc_hour,
)

__all__ = [
    "battle_key", "card_sequence", "compact_time", "deck_ids", "first_crowns", "is_compact_time",
    "iso_time", "non_empty", "outcome", "side_tags", "utc_day", "utc_hour",
]
