SELECT account_id, customer_id, opened_at, count(*) AS txn_count,
       sum(amount)::DECIMAL(26, 2) AS total_amount, min(txn_timestamp) AS first_txn_at
FROM silver_transaction
JOIN silver_account ON account_id = from_account_id
WHERE amount >= 3000 AND txn_timestamp BETWEEN opened_at AND opened_at + INTERVAL 48 HOURS
GROUP BY ALL
HAVING count(*) >= 2
