WITH
-- @include _line_elements
,
-- @include _parsed_records
SELECT source_file AS raw_file_name, line_no,
       CASE WHEN json_type(e, '$.battleTime') = 'VARCHAR' THEN e ->> '$.battleTime' END AS battleTime
FROM parsed_records
