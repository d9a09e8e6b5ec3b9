WITH RECURSIVE walk AS (
    SELECT [src] AS ids, dst, total_amount, txn_count FROM graph_transfer_edges
    UNION ALL
    SELECT list_append(ids, e.src), e.dst, w.total_amount + e.total_amount, w.txn_count + e.txn_count
    FROM walk w JOIN graph_transfer_edges e ON e.src = w.dst
    WHERE len(ids) < 5 AND e.src > ids[1] AND NOT list_contains(ids, e.src)
)
SELECT array_to_string(ids, '>') AS ring, len(ids)::INT AS ring_length,
       round(total_amount, 2) AS ring_total_amount, txn_count AS ring_txn_count
FROM walk
WHERE dst = ids[1] AND len(ids) >= 3
