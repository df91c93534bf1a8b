-- How each staged text reads: leniently for the clean layer, and strictly for quality checks.
WITH texts(raw) AS (
    SELECT bureau_score FROM stg_applications
    UNION SELECT activation_date FROM stg_accounts
    UNION SELECT unnest([transaction_date, amount]) FROM stg_transactions
    UNION SELECT unnest([payment_date, amount]) FROM stg_payments
    UNION SELECT unnest([days_past_due, default_flag]) FROM stg_delinquency
), prefixes AS (
    SELECT raw,
           nullif(regexp_extract(raw, '^ *([+-]?\d+)', 1), '') AS digits,
           nullif(regexp_extract(raw, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1), '')
               AS number
    FROM texts
    WHERE raw IS NOT NULL
)
SELECT raw,
       try_cast(coalesce(digits, '0') AS BIGINT) AS as_integer,
       try_cast(coalesce(number, '0') AS DECIMAL(18, 2)) AS as_amount,
       CASE WHEN regexp_full_match(raw, '\d{4}-\d\d?-\d\d?') AND raw NOT LIKE '0000%'
            THEN try_cast(raw AS DATE) END AS as_date,
       CASE WHEN trim(raw, ' ') = number THEN try_cast(number AS DOUBLE) END AS as_number
FROM prefixes
