SELECT from_account_id AS account_id, txn_date,
       count(*) AS daily_txn_count, sum(amount)::DECIMAL(26, 2) AS daily_amount
FROM silver_transaction
GROUP BY ALL
