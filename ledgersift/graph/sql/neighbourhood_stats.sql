WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY src, dst) AS edge, src, dst FROM graph_transfer_edges
), step AS (
    SELECT edge, src, dst FROM numbered UNION SELECT edge, dst, src FROM numbered
), trail AS (
    SELECT src, dst, [edge] AS used FROM step
    UNION ALL
    SELECT t.src, s.dst, list_append(used, edge)
    FROM trail t JOIN step s ON s.src = t.dst
    WHERE len(used) < 3 AND NOT list_contains(used, edge)
), sizes AS (
    SELECT count(DISTINCT dst) AS size FROM graph_account_nodes LEFT JOIN trail ON src = account_id GROUP BY account_id
)
SELECT min(size) AS min_cluster, max(size) AS max_cluster, avg(size) AS avg_cluster, count(*) AS total_accounts
FROM sizes
