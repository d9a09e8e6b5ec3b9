SELECT * EXCLUDE (extract_date, change_id), change_id
FROM (SELECT * FROM dim_customer UNION ALL BY NAME SELECT * FROM customer_updates)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC NULLS LAST) = 1
