SELECT account_id, window_count AS peak_count, txn_timestamp AS peak_at, window_amount AS peak_amount
FROM structuring_alerts
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY window_count DESC, txn_timestamp) = 1
