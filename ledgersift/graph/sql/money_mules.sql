SELECT account_id AS mule_account, o.name AS owner_name, o.risk_score AS owner_risk, in_degree, out_degree,
       in_degree + out_degree AS total_degree, a.total_amount AS throughput, a.balance_velocity AS velocity
FROM intermediary_hubs
JOIN graph_account_nodes a USING (account_id)
JOIN node_owners o USING (account_id)
