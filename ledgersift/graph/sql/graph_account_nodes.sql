SELECT account_id, customer_id, account_type, currency, balance::DOUBLE AS balance, status, total_txn_count,
       total_amount::DOUBLE AS total_amount, dormancy_days, balance_velocity::DOUBLE AS balance_velocity,
       avg_daily_volume::DOUBLE AS avg_daily_volume, night_txn_pct
FROM gold_account_features
