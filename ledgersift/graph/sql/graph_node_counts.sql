SELECT 'Customer' AS label, count(*) AS node_count FROM graph_customer_nodes
UNION ALL SELECT 'Account', count(*) FROM graph_account_nodes
UNION ALL SELECT 'Merchant', count(*) FROM graph_merchant_nodes
