WITH staged AS {{staged_rows}},
judged AS {{judged_values}},
sound AS (
    SELECT column_name, list(DISTINCT raw) AS texts FROM judged WHERE NOT failed GROUP BY ALL
),
ok AS (SELECT column_name || '=' || unnest(texts) FROM sound),
accepted_fact AS (
    WITH named AS (FROM staged WHERE record_id IS NOT NULL),
    stg_applications AS (
        FROM named WHERE table_name = 'applications'
        AND 'scorecard_version=' || scorecard_version IN (FROM ok)
        AND 'decision=' || decision IN (FROM ok) AND 'bureau_score=' || bureau_score IN (FROM ok)
    ),
    stg_accounts AS (
        FROM named WHERE table_name = 'accounts'
        AND 'activation_date=' || activation_date IN (FROM ok)
    ),
    priced AS (FROM named WHERE amount IS NULL OR 'amount=' || amount IN (FROM ok)),
    stg_transactions AS (FROM priced WHERE 'transaction_date=' || transaction_date IN (FROM ok)),
    stg_payments AS (FROM priced WHERE 'payment_date=' || payment_date IN (FROM ok)),
    stg_delinquency AS (
        FROM named WHERE 'days_past_due=' || days_past_due IN (FROM ok)
        AND 'default_flag=' || default_flag IN (FROM ok)
    )
    FROM {{application_performance}}
),
facts AS (
    SELECT *, struct_pack(basis := 'all', scorecard_version) AS cohort
    FROM {{application_performance}}
    UNION ALL
    SELECT *, struct_pack(basis := 'accepted', scorecard_version) FROM accepted_fact
)
FROM {{cohort_kpis}}
