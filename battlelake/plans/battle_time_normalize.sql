SELECT battleTime,
       CASE WHEN regexp_full_match(battleTime, '[0-9]{8}T[0-9]{6}\.[0-9]{3}Z') THEN try_strptime(battleTime, '%Y%m%dT%H%M%S.%gZ')
            WHEN regexp_full_match(battleTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(battleTime, '%Y-%m-%dT%H:%M:%SZ') END AS battle_time,
       CASE WHEN regexp_full_match(battleTime, '[0-9]{8}T[0-9]{6}\.[0-9]{3}Z') AND try_strptime(battleTime, '%Y%m%dT%H%M%S.%gZ') IS NOT NULL THEN 'compact'
            WHEN regexp_full_match(battleTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') AND try_strptime(battleTime, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL THEN 'iso'
            ELSE 'invalid' END AS form,
       count(*) AS n_records
FROM battles GROUP BY battleTime
