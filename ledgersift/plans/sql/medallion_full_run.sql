SELECT table_name, split_part(table_name, '_', 1) AS layer, row_count
FROM (
    SELECT 'bronze_' || table_name AS table_name, row_count FROM source_database_reload
    UNION ALL SELECT table_name, row_count FROM silver_row_counts
    UNION ALL SELECT table_name, row_count FROM gold_build
    UNION ALL SELECT 'graph_' || lower(label) || '_nodes', node_count FROM graph_node_counts
    UNION ALL SELECT 'graph_owns_edges', count(*) FROM graph_owns_edges
    UNION ALL SELECT 'graph_transfer_edges', count(*) FROM graph_transfer_edges
)
