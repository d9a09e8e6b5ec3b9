SELECT account_type, status, count(DISTINCT account_id) AS accounts, count(DISTINCT customer_id) AS customers,
       sum(amount)::DECIMAL(26, 2) AS total_amount, max(pct_flagged) AS max_pct_flagged
FROM silver_transaction
JOIN silver_account ON account_id = from_account_id
JOIN gold_customer_features USING (customer_id)
WHERE flagged_count > 0
GROUP BY account_type, status
