SELECT query_name, match_count, least(match_count, top) AS reported_rows
FROM (
    SELECT 'rings_3_ascending' AS query_name, count(*) AS match_count, 20 AS top FROM all_ascending_3_rings
    UNION ALL SELECT 'rings_4_ascending', count(*), 20 FROM all_ascending_4_rings
    UNION ALL SELECT 'high_velocity_pairs', count(*), 25 FROM graph_transfer_edges WHERE txn_count >= 5
    UNION ALL SELECT 'flagged_network', count(*), 30 FROM graph_transfer_edges WHERE has_flagged_txn = 1
    UNION ALL SELECT 'multi_account_customers', count(*), 20 FROM all_multi_account_customers
    UNION ALL SELECT 'money_mules', count(*), 20 FROM all_intermediaries
    UNION ALL SELECT 'merchant_hotspots', count(*), 20 FROM graph_merchant_nodes WHERE flag_rate > 10
    UNION ALL SELECT 'cross_border_flows', count(*), 25 FROM all_cross_border_flows
)
