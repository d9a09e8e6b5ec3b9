SELECT customer_id, name, email, phone, upper(trim(country, ' ')) AS country,
       CASE WHEN risk_score IS NOT NULL THEN least(100, greatest(0, risk_score))::DOUBLE END AS risk_score,
       created_at, updated_at
FROM (
    SELECT * FROM dim_customer
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY created_at DESC, customer_id) = 1
)
WHERE email LIKE '_%@_%._%' AND email NOT LIKE '%@%@%' AND name IS NOT NULL AND country IS NOT NULL
