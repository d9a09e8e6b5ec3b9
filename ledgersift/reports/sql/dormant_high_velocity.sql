SELECT account_id, customer_id, status, last_txn_at, dormancy_days, balance_velocity, total_amount
FROM gold_account_features
WHERE dormancy_days > 30 AND balance_velocity >= 100
