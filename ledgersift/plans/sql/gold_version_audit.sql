WITH counted AS (
    SELECT merchant_id,
           nullif(count(*) FILTER (is_old), 0) AS old_total_txns, count(*) AS new_total_txns,
           (sum(is_flagged::INT) FILTER (is_old))::BIGINT AS old_flagged_txns,
           count(*) FILTER (is_flagged) AS new_flagged_txns,
           round((old_flagged_txns / old_total_txns * 100)::VARCHAR::DECIMAL(38, 25), 2)::DOUBLE AS old_flag_rate,
           round((new_flagged_txns / new_total_txns * 100)::VARCHAR::DECIMAL(38, 25), 2)::DOUBLE AS new_flag_rate,
           (sum(amount) FILTER (is_old))::DECIMAL(26, 2) AS old_total_volume,
           sum(amount)::DECIMAL(26, 2) AS new_total_volume
    FROM (SELECT *, txn_timestamp <= TIMESTAMPTZ '2024-03-26 12:00:00+00' AS is_old FROM silver_transaction)
    JOIN silver_merchant USING (merchant_id)
    WHERE txn_timestamp <= TIMESTAMPTZ '2024-03-31 12:00:00+00'
    GROUP BY merchant_id
)
SELECT merchant_id, if(old_total_txns IS NULL, 'added', 'changed') AS change_type, * EXCLUDE (merchant_id)
FROM counted
WHERE old_total_txns IS NULL OR old_total_txns <> new_total_txns
