WITH
-- @include _counted_records
SELECT battle_key, source_file, file_time, battleTime, type, owner_tag, team_crowns, opponent_crowns
FROM (SELECT battle_key, source_file, file_time, battleTime, type, owner, team[1].crowns AS team_crowns, opponent[1].crowns AS opponent_crowns,
             owner AS owner_tag, row_number() OVER (PARTITION BY battle_key ORDER BY file_time DESC, source_file DESC) AS rn
      FROM counted)
WHERE rn = 1
