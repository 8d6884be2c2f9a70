SELECT source_file AS raw_file_name, battleTime,
       CASE WHEN battleTime IS NOT NULL THEN md5(source_file || battleTime) END AS hash_id
FROM battles
