WITH
-- @include _distinct_battles
,
-- @include _player_rows
, online AS (
    SELECT DISTINCT tag, battle_time FROM player_rows WHERE tag IS NOT NULL
), moments AS (
    -- the number rises only when a battle begins; a day can also begin with its peak
    SELECT battle_time AS moment FROM online
    UNION
    SELECT CAST(CAST(battle_time + INTERVAL 30 MINUTE AS DATE) AS TIMESTAMP) FROM online
), counted AS (
    SELECT moment, count(DISTINCT tag) AS players
    FROM moments JOIN online ON battle_time <= moment AND battle_time > moment - INTERVAL 30 MINUTE
    GROUP BY moment
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY players DESC, moment) AS place FROM counted
)
SELECT CAST(moment AS DATE) AS day, players AS peak_players, moment AS peak_time FROM ranked WHERE place = 1
