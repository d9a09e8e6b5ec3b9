SELECT a.dst AS account_id, count(DISTINCT a.src) AS in_degree, count(DISTINCT b.dst) AS out_degree
FROM graph_transfer_edges a
JOIN graph_transfer_edges b ON b.src = a.dst AND a.src <> b.dst
GROUP BY a.dst
HAVING in_degree >= 3 AND out_degree >= 3
