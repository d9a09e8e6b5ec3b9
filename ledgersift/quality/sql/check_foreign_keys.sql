SELECT *, count(*) AS row_count
FROM (
    SELECT 'source' AS layer, 'customer_id' AS column_name, customer_id AS key_value
    FROM dim_account ANTI JOIN dim_customer USING (customer_id)
    UNION ALL SELECT 'source', 'from_account_id', from_account_id
    FROM fact_transaction ANTI JOIN dim_account ON account_id = from_account_id
    UNION ALL SELECT 'source', 'to_account_id', to_account_id
    FROM fact_transaction ANTI JOIN dim_account ON account_id = to_account_id
    UNION ALL SELECT 'source', 'merchant_id', merchant_id
    FROM fact_transaction ANTI JOIN dim_merchant USING (merchant_id)
    UNION ALL SELECT 'silver', 'to_account_id', to_account_id
    FROM silver_transaction ANTI JOIN silver_account ON account_id = to_account_id
    UNION ALL SELECT 'silver', 'merchant_id', merchant_id
    FROM silver_transaction ANTI JOIN silver_merchant USING (merchant_id)
)
WHERE key_value IS NOT NULL
GROUP BY layer, column_name, key_value
