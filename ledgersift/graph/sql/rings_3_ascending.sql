SELECT * FROM all_ascending_3_rings ORDER BY ring_total_amount DESC, node_1, node_2, node_3 LIMIT 20
