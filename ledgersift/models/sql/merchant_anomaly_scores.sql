SELECT merchant_id, category, total_txns, flagged_txns, total_txns * bad / every AS expected_flagged,
       (flagged_txns * every - total_txns * bad) / sqrt(nullif(total_txns * bad * (every - bad), 0)) AS anomaly_score
FROM (
    SELECT *, sum(total_txns) OVER peers AS every, sum(flagged_txns) OVER peers AS bad
    FROM gold_merchant_risk
    WINDOW peers AS (PARTITION BY category)
)
