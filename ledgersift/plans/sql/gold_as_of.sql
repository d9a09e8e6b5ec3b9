WITH earlier AS (SELECT * FROM silver_transaction WHERE txn_timestamp <= TIMESTAMPTZ '2024-02-29 12:00:00+00')
SELECT * FROM (
    WITH silver_transaction AS (SELECT * FROM earlier),
         feature_day AS (SELECT TIMESTAMPTZ '2024-02-29 00:00:00+00' AS midnight)
    SELECT * FROM ({gold_customer_features})
)
