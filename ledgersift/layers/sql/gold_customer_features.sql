-- Means of money are rounded in whole cents. Doubles are rounded by way of their shortest decimal text.
WITH sent AS (
    SELECT *, (amount * 100)::HUGEINT AS cents,
           txn_timestamp > (SELECT midnight FROM feature_day) - INTERVAL 24 HOURS AS in_day,
           txn_timestamp > (SELECT midnight FROM feature_day) - INTERVAL 168 HOURS AS in_week,
           txn_timestamp > (SELECT midnight FROM feature_day) - INTERVAL 720 HOURS AS in_month
    FROM silver_transaction
)
SELECT c.customer_id,
       count(*) AS total_txn_count,
       count(*) FILTER (in_day) AS txn_count_24h,
       count(*) FILTER (in_week) AS txn_count_7d,
       count(*) FILTER (in_month) AS txn_count_30d,
       ((2 * sum(cents) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(16, 2) AS avg_amount,
       ((2 * sum(cents) FILTER (in_month) + txn_count_30d) // (2 * nullif(txn_count_30d, 0)) * 0.01)::DECIMAL(16, 2)
           AS avg_amount_30d,
       round(stddev_samp(amount), 2) AS stddev_amount,
       round(stddev_samp(amount) FILTER (in_month), 2) AS stddev_amount_30d,
       max(amount)::DECIMAL(16, 2) AS max_single_txn,
       min(amount)::DECIMAL(16, 2) AS min_single_txn,
       count(DISTINCT merchant_id) AS unique_merchants_total,
       count(DISTINCT merchant_id) FILTER (in_week) AS unique_merchants_7d,
       count(*) FILTER (is_flagged) AS flagged_count,
       round((flagged_count / count(*) * 100)::VARCHAR::DECIMAL(38, 25), 2)::DOUBLE AS pct_flagged,
       count(*) FILTER (is_international) AS international_txn_count,
       round((sum(hour_of_day) / count(*))::VARCHAR::DECIMAL(38, 25), 1)::DOUBLE AS avg_txn_hour,
       c.name, c.country, c.risk_score
FROM sent
JOIN silver_customer c ON c.customer_id = from_customer_id
GROUP BY c.customer_id, c.name, c.country, c.risk_score
