SELECT txn_id, currency, txn_timestamp, currency IN ('GBP', 'USD', 'EUR') AS currency_ok,
       txn_timestamp BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-03-31 12:00:00+00' AS time_ok,
       currency_ok AND time_ok AS is_valid
FROM silver_transaction
