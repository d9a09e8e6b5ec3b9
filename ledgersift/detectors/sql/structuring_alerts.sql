SELECT txn_id, from_account_id AS account_id, txn_timestamp,
       count(*) OVER week AS window_count, (sum(amount) OVER week)::DECIMAL(26, 2) AS window_amount
FROM silver_transaction
WHERE amount >= 9500 AND amount < 10000
WINDOW week AS (PARTITION BY from_account_id ORDER BY epoch_us(txn_timestamp) RANGE 604800000000 PRECEDING)
QUALIFY window_count >= 3
