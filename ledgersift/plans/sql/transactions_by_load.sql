SELECT *, if(txn_timestamp < TIMESTAMPTZ '2024-03-01 00:00:00+00', 1, 2) AS load FROM silver_transaction
