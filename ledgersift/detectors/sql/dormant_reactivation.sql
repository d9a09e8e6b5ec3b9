SELECT d.account_id, d.txn_date, max(p.txn_date) AS previous_date, (d.txn_date - max(p.txn_date))::INT AS dormant_days,
       d.daily_txn_count, d.daily_amount
FROM account_daily_volume d
JOIN account_daily_volume p ON p.account_id = d.account_id AND p.txn_date < d.txn_date
GROUP BY d.account_id, d.txn_date, d.daily_txn_count, d.daily_amount
HAVING dormant_days > 30
