-- The records of all archived files, with a column for every name that the feeds are known to use.
SELECT fields[list_position(names, 'application_id')] AS application_id,
       fields[list_position(names, 'scorecard_version')] AS scorecard_version,
       fields[list_position(names, 'decision')] AS decision,
       fields[list_position(names, 'bureau_score')] AS bureau_score,
       fields[list_position(names, 'product')] AS product,
       fields[list_position(names, 'channel')] AS channel,
       fields[list_position(names, 'segment')] AS segment,
       fields[list_position(names, 'promo_code')] AS promo_code,
       fields[list_position(names, 'review_note')] AS review_note,
       fields[list_position(names, 'account_id')] AS account_id,
       fields[list_position(names, 'activation_date')] AS activation_date,
       fields[list_position(names, 'transaction_id')] AS transaction_id,
       fields[list_position(names, 'transaction_date')] AS transaction_date,
       fields[list_position(names, 'payment_id')] AS payment_id,
       fields[list_position(names, 'payment_date')] AS payment_date,
       fields[list_position(names, 'amount')] AS amount,
       fields[list_position(names, 'days_past_due')] AS days_past_due,
       fields[list_position(names, 'default_flag')] AS default_flag,
       run_date AS _run_date, file_name AS _source_file, delivered_at AS _ingested_at,
       batch_id AS _batch_id
FROM {{archived_files}}
WHERE is_record
