WITH RECURSIVE link AS (
    SELECT src, dst FROM graph_transfer_edges UNION SELECT dst, src FROM graph_transfer_edges
), lowest (account_id, component_id) USING KEY (account_id) AS (
    SELECT account_id, account_id FROM graph_account_nodes
    UNION ALL
    SELECT dst, min(changed.component_id)
    FROM lowest changed
    JOIN link ON src = changed.account_id
    JOIN recurring.lowest held ON held.account_id = dst AND changed.component_id < held.component_id
    GROUP BY dst
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM lowest
