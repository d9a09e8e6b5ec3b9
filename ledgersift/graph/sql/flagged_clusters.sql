WITH RECURSIVE flagged AS (
    SELECT * FROM graph_transfer_edges WHERE has_flagged_txn = 1
), link AS (
    SELECT src, dst FROM flagged UNION SELECT dst, src FROM flagged
), reach AS (
    SELECT src, src AS dst FROM link
    UNION
    SELECT r.src, l.dst FROM reach r JOIN link l ON l.src = r.dst
), member AS (
    SELECT src AS account_id, min(dst) AS cluster_id FROM reach GROUP BY src
)
SELECT cluster_id, count(DISTINCT account_id) AS account_count, count(DISTINCT customer_id) AS customer_count,
       count(src) AS edge_count, round(sum(flagged.total_amount), 2) AS total_amount
FROM member
JOIN graph_account_nodes USING (account_id)
LEFT JOIN flagged ON src = account_id
GROUP BY cluster_id
