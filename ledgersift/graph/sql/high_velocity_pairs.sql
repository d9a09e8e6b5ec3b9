SELECT src AS from_account, dst AS to_account, txn_count, total_amount, avg_amount, has_flagged_txn AS has_flag
FROM graph_transfer_edges
WHERE txn_count >= 5
ORDER BY txn_count DESC, src, dst
LIMIT 25
