-- The staged rows and the records of the archived drops, by the file name of their feed.
SELECT table_name || '.csv' AS file_name, * EXCLUDE (table_name, record_id) FROM {{staged_rows}}
UNION ALL BY NAME
SELECT _source_file AS file_name, * FROM {{archived_records}}
