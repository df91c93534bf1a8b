WITH entries AS (SELECT *, amount_cents::DECIMAL(28, 0) * 0.01 AS amount FROM collection_entries)
SELECT scorecard_version, product, count(DISTINCT account_id) AS accounts,
       ifnull(sum(amount) FILTER (entry_type = 'recovery'), 0)::DECIMAL(28, 2) AS recovered,
       ifnull(sum(amount) FILTER (entry_type = 'write_off'), 0)::DECIMAL(28, 2) AS written_off,
       (ifnull(sum(amount), 0) - recovered - written_off)::DECIMAL(28, 2) AS unclassified,
       written_off / nullif(recovered + written_off, 0) AS loss_given_default
FROM entries LEFT JOIN {{booked_accounts}} USING (account_id)
GROUP BY scorecard_version, product
