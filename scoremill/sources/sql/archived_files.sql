-- Each line of the archive with the names in its header and, if it is a record, its fields.
WITH split AS (
    SELECT *, [
        [
            CASE WHEN regexp_full_match(field, '"(?:[^"]|"")*"')
                 THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ]
        FOR line IN [regexp_replace(coalesce(header_text, ''), '^\x{FEFF}', ''), line_text]
    ] AS parts
    FROM drop_lines
)
SELECT run_date, batch_id, file_name, delivered_at, parts[1] AS names,
       coalesce(trim(line_text, ' ') <> '', false) AS is_record,
       [
           CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
                THEN field END
           FOR field IN parts[2]
       ] AS fields
FROM split
