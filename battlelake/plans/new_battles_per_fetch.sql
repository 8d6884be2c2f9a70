WITH
-- @include _counted_records
, files AS (SELECT source_file, min(owner) AS owner_tag, min(file_time) AS file_time, count(*) AS n_records FROM counted GROUP BY source_file),
keys AS (SELECT DISTINCT c.source_file, c.battle_key, f.owner_tag, f.file_time FROM counted c JOIN files f USING (source_file)),
firsts AS (SELECT owner_tag, battle_key, min(file_time) AS first_time FROM keys GROUP BY ALL),
per_file AS (
    SELECT k.source_file, count(*) AS n_battles, count(*) FILTER (WHERE k.file_time <= f.first_time) AS n_new
    FROM keys k JOIN firsts f USING (owner_tag, battle_key) GROUP BY k.source_file
)
SELECT f.source_file, f.owner_tag, f.file_time, f.n_records, p.n_battles, p.n_new FROM files f JOIN per_file p USING (source_file)
