WITH
-- @include _line_elements
, per_line AS (
    SELECT DISTINCT source_file, line_no, blank, valid, jt, elems,
           valid AND NOT (jt IN ('OBJECT', 'ARRAY') AND len(elems) > 0 AND list_bool_and(list_transform(elems, lambda x: json_type(x) = 'OBJECT'))) AS not_battle
    FROM line_elements
)
SELECT source_file, CAST(regexp_extract(source_file, 'extracted_at=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS day,
       count(*) AS n_lines, count(*) FILTER (WHERE blank) AS n_blank,
       count(*) FILTER (WHERE NOT blank AND (NOT valid OR not_battle)) AS n_bad,
       coalesce(sum(len(elems)), 0) AS n_records,
       coalesce(sum(len(list_filter(elems, lambda x: coalesce(json_type(x, '$.battleTime') = 'VARCHAR', false)))), 0) AS n_battles
FROM per_line GROUP BY source_file
