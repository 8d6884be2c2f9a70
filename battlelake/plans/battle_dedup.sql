WITH
-- @include _counted_records
SELECT battle_key,
       any_value(CASE WHEN regexp_full_match(battleTime, '[0-9]{8}T[0-9]{6}\.[0-9]{3}Z') THEN try_strptime(battleTime, '%Y%m%dT%H%M%S.%gZ') END) AS battle_time,
       count(*) AS n_records, count(DISTINCT source_file) AS n_files, min(file_time) AS first_file_time,
       first(source_file ORDER BY file_time, source_file) AS first_source_file
FROM counted GROUP BY battle_key
