SELECT *, count(*) AS row_count
FROM (
    SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, customer_id AS key_value FROM dim_customer
    UNION ALL SELECT 'dim_customer', 'email', email FROM dim_customer
    UNION ALL SELECT 'dim_merchant', 'merchant_id', merchant_id FROM dim_merchant
    UNION ALL SELECT 'dim_account', 'account_id', account_id FROM dim_account
    UNION ALL SELECT 'fact_transaction', 'txn_id', txn_id FROM fact_transaction
)
GROUP BY table_name, column_name, key_value
HAVING count(key_value) > 1
