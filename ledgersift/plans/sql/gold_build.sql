SELECT 'gold_customer_features' AS table_name, count(DISTINCT from_customer_id) AS row_count, count(*) AS txn_count
FROM silver_transaction
UNION ALL
SELECT 'gold_account_features', count(DISTINCT from_account_id), count(*) FROM silver_transaction
UNION ALL
SELECT 'gold_transaction_pairs', count(DISTINCT (from_account_id, to_account_id)), count(*)
FROM silver_transaction WHERE to_account_id IS NOT NULL
UNION ALL
SELECT 'gold_merchant_risk', count(DISTINCT merchant_id), count(*)
FROM silver_transaction JOIN silver_merchant USING (merchant_id)
