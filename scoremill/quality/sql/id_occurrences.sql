-- How often each id occurs in its batch, for the tables whose ids are checked.
SELECT table_name, _run_date, _batch_id, check_name, record_id, count(*) AS occurrences
FROM {{staged_rows}} JOIN {{default_checks}} USING (table_name)
WHERE kind = 'duplicate_id'
GROUP BY ALL
