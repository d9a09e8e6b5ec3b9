SELECT * FROM all_multi_account_customers ORDER BY acct_count DESC, pct_flagged DESC, customer_id LIMIT 20
