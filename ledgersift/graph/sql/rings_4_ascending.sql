SELECT * FROM all_ascending_4_rings ORDER BY ring_total_amount DESC, node_1, node_2, node_3, node_4 LIMIT 20
