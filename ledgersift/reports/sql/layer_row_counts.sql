SELECT coalesce(table_name, 'total') AS table_name, sum(row_count)::BIGINT AS row_count
FROM silver_row_counts
GROUP BY ROLLUP (table_name)
