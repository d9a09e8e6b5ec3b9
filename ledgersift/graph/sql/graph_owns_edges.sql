SELECT customer_id AS src, account_id AS dst, account_type, status FROM gold_account_features
