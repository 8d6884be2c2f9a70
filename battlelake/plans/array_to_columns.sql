SELECT source_file AS raw_file_name, battleTime, side, p.tag AS tag,
       p.princessTowersHitPoints[1] AS princessTowersHitPoints_1, p.princessTowersHitPoints[2] AS princessTowersHitPoints_2
FROM (SELECT source_file, battleTime, 'team' AS side, unnest(team) AS p FROM battles
      UNION ALL
      SELECT source_file, battleTime, 'opponent', unnest(opponent) FROM battles)
