WITH
-- @include _distinct_battles
,
-- @include _player_rows
, t AS (SELECT battle_key, tag, result FROM player_rows WHERE side = 'team'),
o AS (SELECT battle_key, tag, result FROM player_rows WHERE side = 'opponent')
SELECT least(t.tag, o.tag) AS tag_a, greatest(t.tag, o.tag) AS tag_b, count(*) AS n_battles,
       count(*) FILTER (WHERE (t.tag < o.tag AND t.result = 'win') OR (o.tag < t.tag AND o.result = 'win')) AS wins_a,
       count(*) FILTER (WHERE (t.tag < o.tag AND t.result = 'loss') OR (o.tag < t.tag AND o.result = 'loss')) AS wins_b,
       count(*) FILTER (WHERE t.result = 'draw') AS draws
FROM t JOIN o USING (battle_key) GROUP BY 1, 2
