WITH
-- @include _distinct_battles
, entries AS (SELECT unnest(player.cards) AS c FROM decks)
SELECT c.id AS card_id, c.level AS level, c.maxLevel AS max_level, count(*) AS n, c.level > c.maxLevel AS over_max
FROM entries GROUP BY c.id, c.level, c.maxLevel
