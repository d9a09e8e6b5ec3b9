WITH labelled AS (
    SELECT DISTINCT from_account_id AS account_id, flag_reason AS pattern FROM silver_transaction WHERE is_flagged
), verdict AS (
    SELECT pattern, a.account_id IS NOT NULL AS is_alerted, l.account_id IS NOT NULL AS is_labelled
    FROM account_alerts a FULL JOIN labelled l USING (account_id, pattern)
)
SELECT pattern,
       count(*) FILTER (is_alerted AND is_labelled) AS true_positives,
       count(*) FILTER (is_alerted AND NOT is_labelled) AS false_positives,
       count(*) FILTER (is_labelled AND NOT is_alerted) AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM (
    VALUES ('circular_ring'), ('velocity_spike'), ('structuring'), ('new_account_exploitation'),
           ('high_velocity_pair'), ('cross_border_anomaly')
) AS named (pattern)
LEFT JOIN verdict USING (pattern)
GROUP BY pattern
