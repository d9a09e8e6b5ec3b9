WITH RECURSIVE flow AS (
    SELECT src, dst, total_amount / sum(total_amount) OVER (PARTITION BY src) AS part
    FROM graph_transfer_edges WHERE src <> dst
), score AS (
    SELECT 0 AS step, account_id, 1 / count(*) OVER () AS flow_rank FROM graph_account_nodes
    UNION ALL
    SELECT step + 1, account_id,
           (0.15 + 0.85 * sum(if(account_id IN (SELECT src FROM flow), 0, flow_rank)) OVER ()) / count(*) OVER ()
           + 0.85 * coalesce(received, 0)
    FROM score
    LEFT JOIN (
        SELECT dst AS account_id, sum(part * flow_rank) AS received
        FROM score JOIN flow ON src = account_id GROUP BY dst
    ) USING (account_id)
    WHERE step < 20
)
SELECT account_id, flow_rank FROM score WHERE step = 20
