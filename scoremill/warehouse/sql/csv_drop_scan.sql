SELECT transaction_id, account_id, transaction_date, amount,
       _run_date, _source_file, _ingested_at, _batch_id
FROM {{archived_records}}
WHERE _source_file = 'transactions.csv'
