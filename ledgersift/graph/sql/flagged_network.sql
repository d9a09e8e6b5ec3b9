SELECT s.name AS sender_customer, s.risk_score AS sender_risk, src AS from_account, dst AS to_account,
       r.name AS receiver_customer, r.risk_score AS receiver_risk,
       total_amount AS flagged_edge_amount, txn_count AS edge_txn_count
FROM graph_transfer_edges
JOIN node_owners s ON s.account_id = src
JOIN node_owners r ON r.account_id = dst
WHERE has_flagged_txn = 1
ORDER BY total_amount DESC, src, dst
LIMIT 30
