SELECT d.*, count(p.txn_date) AS baseline_days, coalesce(sum(p.daily_amount), 0)::DECIMAL(26, 2) AS baseline_amount,
       baseline_days >= 5 AND d.daily_amount * baseline_days > 5 * baseline_amount AS is_outlier
FROM account_daily_volume d
LEFT JOIN account_daily_volume p ON p.account_id = d.account_id AND d.txn_date - p.txn_date BETWEEN 1 AND 30
GROUP BY d.account_id, d.txn_date, d.daily_txn_count, d.daily_amount
