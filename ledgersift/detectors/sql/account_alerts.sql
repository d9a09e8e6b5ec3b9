WITH hit AS (
    SELECT unnest(string_split(ring, '>')) AS account_id, 'circular_ring' AS pattern FROM find_rings
    UNION SELECT account_id, 'velocity_spike' FROM velocity_spikes
    UNION SELECT account_id, 'structuring' FROM structuring
    UNION SELECT account_id, 'new_account_exploitation' FROM new_account_abuse
    UNION SELECT from_account_id, 'cross_border_anomaly' FROM high_risk_corridor
    UNION SELECT src, 'high_velocity_pair' FROM graph_transfer_edges WHERE txn_count >= 5
)
SELECT account_id, pattern, customer_id, risk_score, count(*) OVER (PARTITION BY account_id) AS pattern_count
FROM hit
JOIN silver_account USING (account_id)
JOIN silver_customer USING (customer_id)
