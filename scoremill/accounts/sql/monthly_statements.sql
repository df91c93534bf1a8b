WITH records(account_id, moved_on, bought, repaid) AS (
    SELECT account_id, transaction_date, amount, 0 FROM {{current_transactions}}
    UNION ALL SELECT account_id, payment_date, 0, amount FROM {{current_payments}}
    UNION ALL SELECT account_id, opened_on, 0, 0 FROM {{current_accounts}}
), movements AS (
    FROM records WHERE COLUMNS(*) IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(_run_date)), last_day(max(_run_date)),
                                  INTERVAL 1 DAY))::DATE AS today
    FROM (SELECT _run_date FROM stg_transactions UNION SELECT _run_date FROM stg_payments
          UNION SELECT _run_date FROM stg_accounts)
), unplaced AS (
    SELECT account_id, (SELECT date_trunc('month', max(today))::DATE FROM calendar)
               AS statement_month,
           sum(bought) AS not_billed, sum(repaid) AS not_credited
    FROM records WHERE moved_on IS NULL OR moved_on > (SELECT max(today) FROM calendar)
    GROUP BY account_id
), days AS (
    SELECT account_id, today, date_trunc('month', today)::DATE AS statement_month,
           sum(bought - repaid) AS balance,
           sum(bought - repaid) FILTER (moved_on < date_trunc('month', today)) AS brought_forward,
           sum(bought) FILTER (moved_on = today) AS bought_today,
           sum(repaid) FILTER (moved_on = today) AS repaid_today
    FROM calendar JOIN movements ON moved_on <= today
    GROUP BY account_id, today
), months AS (
    SELECT account_id, statement_month,
           ifnull(max(brought_forward), 0)::DECIMAL(28, 2) AS opening_balance,
           ifnull(sum(bought_today), 0)::DECIMAL(28, 2) AS spend,
           ifnull(sum(repaid_today), 0)::DECIMAL(28, 2) AS paid,
           arg_max(balance, today)::DECIMAL(28, 2) AS closing_balance,
           ifnull(max(not_billed), 0)::DECIMAL(28, 2) AS unplaced_spend,
           ifnull(max(not_credited), 0)::DECIMAL(28, 2) AS unplaced_paid,
           sum(balance) / day(last_day(statement_month)) AS average_daily_balance
    FROM days LEFT JOIN unplaced USING (account_id, statement_month)
    GROUP BY account_id, statement_month
)
SELECT scorecard_version, product, months.*,
       greatest(average_daily_balance, 0) * interest_rate / 100
           * day(last_day(statement_month)) / 365 AS interest,
       closing_balance > credit_limit_max AS over_limit
FROM months
JOIN {{booked_accounts}} USING (account_id)
LEFT JOIN ref_products ON product_code = product
