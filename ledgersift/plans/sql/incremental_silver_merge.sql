WITH current_transactions AS (
    SELECT * EXCLUDE (extract_date)
    FROM (SELECT * FROM fact_transaction UNION ALL BY NAME SELECT * FROM txn_updates)
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY change_id DESC NULLS LAST) = 1
)
SELECT * EXCLUDE (change_id), change_id FROM ({silver_transaction})
