SELECT t.*,
       s.customer_id AS from_customer_id, s.customer_name AS from_customer_name,
       s.customer_country AS from_country, s.account_type AS from_account_type,
       r.customer_country AS to_country,
       m.name AS merchant_name, m.category AS merchant_category,
       m.country AS merchant_country, m.risk_tier AS merchant_risk_tier,
       hour(make_timestamp(epoch_us(txn_timestamp)))::INT AS hour_of_day,
       (1 + dayofweek(make_timestamp(epoch_us(txn_timestamp))))::INT AS day_of_week,
       make_timestamp(epoch_us(txn_timestamp))::DATE AS txn_date,
       coalesce(s.customer_country <> coalesce(m.country, r.customer_country), false) AS is_international,
       ['micro', 'small', 'medium', 'large', 'xlarge'][
           1 + len([bound FOR bound IN [50, 500, 5000, 10000] IF amount >= bound])
       ] AS amount_bucket
FROM current_transactions t
JOIN silver_account s ON s.account_id = t.from_account_id
LEFT JOIN silver_account r ON r.account_id = t.to_account_id
LEFT JOIN silver_merchant m ON m.merchant_id = t.merchant_id
WHERE amount > 0
