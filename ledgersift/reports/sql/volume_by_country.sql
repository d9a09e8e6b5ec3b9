SELECT from_country AS country, count(DISTINCT from_customer_id) AS customers,
       count(DISTINCT from_account_id) AS accounts, count(*) AS txn_count, sum(amount)::DECIMAL(26, 2) AS total_amount
FROM silver_transaction
GROUP BY from_country
