-- Every required column, with the check that the default rules apply to it, if any.
SELECT table_name, column_name, kind, kind || '(' || column_name || ')' AS check_name
FROM (VALUES
    ('applications', 'application_id', 'duplicate_id'),
    ('applications', 'scorecard_version', 'invalid_enum'),
    ('applications', 'decision', 'invalid_enum'),
    ('applications', 'bureau_score', 'out_of_range'),
    ('applications', 'product', NULL),
    ('applications', 'channel', NULL),
    ('applications', 'segment', NULL),
    ('accounts', 'account_id', 'duplicate_id'),
    ('accounts', 'application_id', NULL),
    ('accounts', 'activation_date', 'invalid_date'),
    ('transactions', 'transaction_id', 'duplicate_id'),
    ('transactions', 'account_id', NULL),
    ('transactions', 'transaction_date', 'invalid_date'),
    ('transactions', 'amount', 'negative_values'),
    ('payments', 'payment_id', 'duplicate_id'),
    ('payments', 'account_id', NULL),
    ('payments', 'payment_date', 'invalid_date'),
    ('payments', 'amount', 'negative_values'),
    ('delinquency', 'account_id', NULL),
    ('delinquency', 'days_past_due', 'invalid_enum'),
    ('delinquency', 'default_flag', 'invalid_enum')
) checks(table_name, column_name, kind)
