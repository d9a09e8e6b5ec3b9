SELECT 'dim_customer' AS table_name, customer_id AS record_id,
       CASE WHEN email IS NULL OR email NOT LIKE '_%@_%._%' OR email LIKE '%@%@%' THEN 'bad_email'
            WHEN place > 1 THEN 'superseded'
            ELSE 'missing_field' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY created_at DESC, customer_id) AS place FROM dim_customer)
ANTI JOIN silver_customer USING (customer_id)
UNION
SELECT 'dim_merchant', merchant_id,
       if(lower(trim(risk_tier, ' ')) IN ('low', 'medium', 'high'), 'superseded', 'bad_risk_tier')
FROM dim_merchant ANTI JOIN silver_merchant USING (merchant_id)
UNION
SELECT 'dim_account', account_id,
       if(lower(trim(status, ' ')) IN ('active', 'suspended', 'closed'), 'no_owner', 'bad_status')
FROM dim_account ANTI JOIN silver_account USING (account_id)
UNION
SELECT 'fact_transaction', txn_id, if(amount > 0, 'no_sender', 'bad_amount')
FROM fact_transaction ANTI JOIN silver_transaction USING (txn_id)
