SELECT account_id, customer_id, account_type, currency, balance,
       if(code = 'closed' AND closed_at IS NULL, 'active', code) AS status,
       opened_at, closed_at, name AS customer_name, country AS customer_country
FROM (SELECT *, lower(trim(status, ' ')) AS code FROM dim_account)
JOIN silver_customer USING (customer_id)
WHERE code IN ('active', 'suspended', 'closed')
