WITH weekly AS (
    SELECT merchant_id, date_trunc('week', txn_date)::DATE AS week_start,
           count(*) AS total_txns, count(*) FILTER (is_flagged) AS flagged_txns
    FROM silver_transaction JOIN silver_merchant USING (merchant_id)
    GROUP BY ALL
)
SELECT w.*, w.flagged_txns / w.total_txns * 100 AS flag_rate,
       p.week_start AS previous_week_start, p.flagged_txns / p.total_txns * 100 AS previous_flag_rate
FROM weekly w
ASOF JOIN weekly p ON p.merchant_id = w.merchant_id AND p.week_start < w.week_start
WHERE w.flagged_txns > 0 AND w.flagged_txns * p.total_txns >= 2 * p.flagged_txns * w.total_txns
