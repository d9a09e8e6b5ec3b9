SELECT 'silver_customer' AS table_name, 'dim_customer' AS source_table, count(*) AS row_count FROM silver_customer
UNION ALL SELECT 'silver_merchant', 'dim_merchant', count(*) FROM silver_merchant
UNION ALL SELECT 'silver_account', 'dim_account', count(*) FROM silver_account
UNION ALL SELECT 'silver_transaction', 'fact_transaction', count(*) FROM silver_transaction
