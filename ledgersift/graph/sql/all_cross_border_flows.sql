SELECT s.name AS sender, s.country AS sender_country, src AS from_account,
       r.name AS receiver, r.country AS receiver_country, dst AS to_account,
       total_amount, txn_count, has_flagged_txn AS has_flag
FROM graph_transfer_edges
JOIN node_owners s ON s.account_id = src
JOIN node_owners r ON r.account_id = dst
WHERE s.country <> r.country
