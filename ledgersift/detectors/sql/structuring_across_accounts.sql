WITH near AS (SELECT * FROM silver_transaction WHERE amount >= 9500 AND amount < 10000)
SELECT a.from_customer_id AS customer_id, a.txn_timestamp AS alert_at, count(*) AS txn_count,
       count(DISTINCT b.from_account_id) AS account_count, sum(b.amount)::DECIMAL(26, 2) AS total_amount
FROM near a
JOIN near b ON b.from_customer_id = a.from_customer_id
    AND b.txn_timestamp BETWEEN a.txn_timestamp - INTERVAL 168 HOURS AND a.txn_timestamp
GROUP BY a.from_customer_id, a.txn_timestamp, a.txn_id
HAVING txn_count >= 3 AND account_count >= 2
QUALIFY row_number() OVER (PARTITION BY a.from_customer_id ORDER BY a.txn_timestamp) = 1
