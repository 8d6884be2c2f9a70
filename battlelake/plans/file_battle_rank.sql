SELECT source_file AS raw_file_name, battleTime,
       CAST(dense_rank() OVER (PARTITION BY source_file ORDER BY battleTime ASC NULLS FIRST) AS INTEGER) AS file_battle_id
FROM battles
