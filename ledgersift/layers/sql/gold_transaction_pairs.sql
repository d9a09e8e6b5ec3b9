SELECT from_account_id, to_account_id, count(*) AS txn_count,
       sum(amount)::DECIMAL(26, 2) AS total_amount,
       (((sum(amount) * 200)::HUGEINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(16, 2) AS avg_amount,
       min(amount)::DECIMAL(16, 2) AS min_amount, max(amount)::DECIMAL(16, 2) AS max_amount,
       min(txn_timestamp) AS first_txn, max(txn_timestamp) AS last_txn,
       (count(*) FILTER (is_flagged) > 0)::INT AS has_flagged_txn
FROM silver_transaction
WHERE to_account_id IS NOT NULL
GROUP BY from_account_id, to_account_id
