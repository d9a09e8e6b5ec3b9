SELECT kept.table_name, given.row_count AS input_rows, kept.row_count, given.row_count - kept.row_count AS dropped_rows
FROM silver_row_counts kept
JOIN source_database_reload given ON given.table_name = kept.source_table
