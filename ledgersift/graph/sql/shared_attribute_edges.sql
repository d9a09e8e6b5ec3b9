WITH held AS (
    SELECT customer_id, 'phone' AS shared_attribute, regexp_replace(phone, '[^0-9]', '', 'g') AS shared_value
    FROM silver_customer
    UNION ALL
    SELECT customer_id, 'email_domain', lower(trim(split_part(email, '@', 2), ' ')) FROM silver_customer
), uncommon AS (
    SELECT * FROM held WHERE shared_value <> ''
    QUALIFY count(*) OVER (PARTITION BY shared_attribute, shared_value) <= 10
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, shared_attribute, shared_value
FROM uncommon a JOIN uncommon b USING (shared_attribute, shared_value)
WHERE a.customer_id < b.customer_id
