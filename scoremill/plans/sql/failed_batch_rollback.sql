WITH failed AS (SELECT batch_id AS _batch_id FROM {{run_ledger}} WHERE status = 'failed'),
remaining AS (FROM {{staged_rows}} ANTI JOIN failed USING (_batch_id)),
afterwards AS (
    WITH stg_applications AS (FROM remaining WHERE table_name = 'applications'),
    stg_accounts AS (FROM remaining WHERE table_name = 'accounts'),
    stg_transactions AS (FROM remaining WHERE table_name = 'transactions'),
    stg_payments AS (FROM remaining WHERE table_name = 'payments'),
    stg_delinquency AS (FROM remaining WHERE table_name = 'delinquency')
    FROM {{stored_rows}}
),
copies AS (
    SELECT table_name, _run_date, count(*) FILTER (is_old) AS had,
           count(*) FILTER (NOT is_old) AS has
    FROM (SELECT *, true AS is_old FROM {{stored_rows}} UNION ALL SELECT *, false FROM afterwards)
    GROUP BY table_name, _run_date, content
)
SELECT table_name, _run_date, sum(had)::BIGINT AS rows_before,
       sum(had - least(had, has))::BIGINT AS removed, sum(has - least(had, has))::BIGINT AS added,
       sum(has)::BIGINT AS rows_after
FROM copies
GROUP BY ALL
