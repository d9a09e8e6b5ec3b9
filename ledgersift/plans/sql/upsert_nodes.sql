SELECT *
FROM (
    (
        WITH silver_transaction AS (SELECT * FROM transactions_by_load WHERE load = 1),
             gold_account_features AS ({gold_account_features})
        SELECT *, 1 AS last_load FROM ({graph_account_nodes})
    ) UNION ALL (
        WITH silver_transaction AS (SELECT * FROM transactions_by_load WHERE load = 2),
             gold_account_features AS ({gold_account_features})
        SELECT *, 2 FROM ({graph_account_nodes})
    )
)
QUALIFY last_load = max(last_load) OVER (PARTITION BY account_id)
