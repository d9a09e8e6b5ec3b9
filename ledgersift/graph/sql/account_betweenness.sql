WITH RECURSIVE walk AS (
    SELECT src, dst, []::VARCHAR[] AS via FROM graph_transfer_edges
    UNION ALL
    SELECT w.src, e.dst, list_append(via, e.src) FROM walk w JOIN graph_transfer_edges e ON e.src = w.dst
    WHERE len(via) < 2
), shortest AS (
    SELECT * FROM walk WHERE src <> dst QUALIFY len(via) = min(len(via)) OVER (PARTITION BY src, dst)
), credit AS (
    SELECT unnest(via) AS account_id, 1 / count(*) OVER (PARTITION BY src, dst) AS part FROM shortest
)
SELECT account_id, coalesce(sum(part), 0) AS betweenness
FROM graph_account_nodes LEFT JOIN credit USING (account_id)
GROUP BY account_id
