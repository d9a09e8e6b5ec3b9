SELECT from_account_id AS account_id, max(n) AS peak_count,
       first(txn_timestamp ORDER BY n DESC, txn_timestamp) AS peak_at, min(txn_timestamp) AS first_alert_at
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY from_account_id ORDER BY epoch_us(txn_timestamp) RANGE 3600000000 PRECEDING
    ) AS n
    FROM silver_transaction
)
WHERE n > 10
GROUP BY from_account_id
