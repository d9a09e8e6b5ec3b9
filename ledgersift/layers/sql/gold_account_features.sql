WITH sent AS (
    SELECT from_account_id AS account_id, count(*) AS n, (sum(amount) * 100)::HUGEINT AS cents,
           max(txn_timestamp) AS last_txn_at, min(txn_timestamp) AS first_txn_at,
           count(*) FILTER (hour_of_day NOT BETWEEN 6 AND 21) AS at_night,
           max(txn_date) AS last_day, max(txn_date) - min(txn_date) AS span,
           count(DISTINCT txn_date) AS active_days, max(day_total) AS best_day
    FROM (SELECT *, sum(amount) OVER (PARTITION BY from_account_id, txn_date) AS day_total FROM silver_transaction)
    GROUP BY from_account_id
)
SELECT account_id, n AS total_txn_count,
       (cents * 0.01)::DECIMAL(26, 2) AS total_amount,
       ((2 * cents + n) // (2 * n) * 0.01)::DECIMAL(16, 2) AS avg_txn_amount,
       last_txn_at, first_txn_at,
       round((at_night / n * 100)::VARCHAR::DECIMAL(38, 25), 2)::DOUBLE AS night_txn_pct,
       ((SELECT midnight FROM feature_day)::DATE - last_day)::INT AS dormancy_days,
       span::INT AS active_span_days,
       ((2 * cents + greatest(span, 1)) // (2 * greatest(span, 1)) * 0.01)::DECIMAL(27, 2) AS balance_velocity,
       ((2 * cents + active_days) // (2 * active_days) * 0.01)::DECIMAL(26, 2) AS avg_daily_volume,
       best_day::DECIMAL(26, 2) AS max_daily_volume,
       customer_id, account_type, currency, balance, status
FROM sent
JOIN silver_account USING (account_id)
