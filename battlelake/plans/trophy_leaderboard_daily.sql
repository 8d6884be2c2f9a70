WITH
-- @include _distinct_battles
,
-- @include _player_rows
, per AS (SELECT day, tag, sum(tc) AS net, count(*) AS n FROM player_rows WHERE tc IS NOT NULL GROUP BY day, tag),
names AS (SELECT day, tag, first(name ORDER BY battle_time DESC, battle_key DESC) AS name FROM player_rows GROUP BY day, tag),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY net DESC, n DESC, tag ASC) AS INTEGER) AS rank FROM per)
SELECT r.day, r.rank, r.tag, n.name, r.net, r.n AS n_battles FROM ranked r JOIN names n USING (day, tag) WHERE r.rank <= 100
