SELECT a.src AS node_1, b.src AS node_2, c.src AS node_3, d.src AS node_4,
       round(a.total_amount + b.total_amount + c.total_amount + d.total_amount, 2) AS ring_total_amount,
       a.txn_count + b.txn_count + c.txn_count + d.txn_count AS ring_txn_count
FROM graph_transfer_edges a
JOIN graph_transfer_edges b ON b.src = a.dst AND a.src < b.src
JOIN graph_transfer_edges c ON c.src = b.dst AND b.src < c.src
JOIN graph_transfer_edges d ON d.src = c.dst AND c.src < d.src AND d.dst = a.src
