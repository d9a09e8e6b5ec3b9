SELECT 'OWNS' AS relationship, count(*) AS edge_count FROM graph_owns_edges
UNION ALL SELECT 'TRANSACTED_WITH', count(*) FROM graph_transfer_edges
