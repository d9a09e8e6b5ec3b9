SELECT label AS name, 'node' AS kind, node_count AS item_count FROM graph_node_counts
UNION ALL SELECT relationship, 'relationship', edge_count FROM graph_edge_counts
