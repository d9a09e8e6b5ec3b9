SELECT a.src AS account_1, b.src AS account_2, c.src AS account_3
FROM graph_transfer_edges a
JOIN graph_transfer_edges b ON b.src = a.dst
JOIN graph_transfer_edges c ON c.src = b.dst AND c.dst = a.src
WHERE b.src NOT IN (a.src, c.src)
