WITH
-- @include _distinct_battles
, banded AS (SELECT *, CAST(floor(player.startingTrophies / 1000) * 1000 AS BIGINT) AS band FROM decks WHERE player.startingTrophies IS NOT NULL),
per_band AS (SELECT band, count(*) AS band_decks FROM banded GROUP BY band)
SELECT b.band, b.card_id, count(*) AS n_decks, count(*) / any_value(p.band_decks) AS usage_rate,
       (count(*) FILTER (WHERE b.result = 'win')) / count(*) AS win_rate
FROM (SELECT band, result, unnest(deck) AS card_id FROM banded) b JOIN per_band p USING (band)
GROUP BY b.band, b.card_id
