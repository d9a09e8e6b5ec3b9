SELECT merchant_id, count(*) AS total_txns, count(*) FILTER (is_flagged) AS flagged_txns,
       round((flagged_txns / total_txns * 100)::VARCHAR::DECIMAL(38, 25), 2)::DOUBLE AS flag_rate,
       count(DISTINCT from_customer_id) AS unique_customers,
       (((sum(amount) * 200)::HUGEINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(16, 2) AS avg_txn_amount,
       round(stddev_samp(amount), 2) AS stddev_txn_amount,
       max(amount)::DECIMAL(16, 2) AS max_txn_amount, sum(amount)::DECIMAL(26, 2) AS total_volume,
       name, category, country, risk_tier
FROM silver_transaction
JOIN silver_merchant USING (merchant_id)
GROUP BY merchant_id, name, category, country, risk_tier
