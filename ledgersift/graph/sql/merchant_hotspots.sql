SELECT * EXCLUDE (avg_txn_amount) RENAME (name AS merchant_name, flag_rate AS flag_rate_pct)
FROM graph_merchant_nodes
WHERE flag_rate > 10
ORDER BY flag_rate DESC, merchant_id
LIMIT 20
