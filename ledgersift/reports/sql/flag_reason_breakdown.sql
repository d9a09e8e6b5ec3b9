SELECT flag_reason, count(*) FILTER (is_flagged) AS txn_count FROM fact_transaction GROUP BY ALL HAVING txn_count > 0
