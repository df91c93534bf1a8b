WITH approvals AS (
    SELECT DISTINCT application_id, _run_date AS approval_date
    FROM stg_applications WHERE application_id IS NOT NULL AND decision = 'approved'
), openings AS (
    SELECT DISTINCT account_id, application_id, _run_date AS account_date
    FROM stg_accounts WHERE account_id IS NOT NULL
)
SELECT a.*, account_id, account_date,
       CASE WHEN account_id IS NOT NULL THEN 'activated'
            WHEN (SELECT max(_run_date) FROM stg_accounts) > approval_date + 30 THEN 'expired'
            ELSE 'waiting' END AS status
FROM approvals a
LEFT JOIN openings o
  ON o.application_id = a.application_id
 AND account_date BETWEEN approval_date AND approval_date + 30
