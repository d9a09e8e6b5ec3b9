SELECT *
FROM (
    (
        WITH silver_transaction AS (SELECT * FROM transactions_by_load WHERE load = 1),
             graph_account_nodes AS (SELECT from_account_id AS account_id FROM silver_transaction),
             gold_transaction_pairs AS ({gold_transaction_pairs})
        SELECT *, 1 AS last_load FROM ({graph_transfer_edges})
    ) UNION ALL (
        WITH silver_transaction AS (SELECT * FROM transactions_by_load WHERE load = 2),
             gold_transaction_pairs AS ({gold_transaction_pairs})
        SELECT *, 2 FROM ({graph_transfer_edges})
    )
)
QUALIFY last_load = max(last_load) OVER (PARTITION BY src, dst)
