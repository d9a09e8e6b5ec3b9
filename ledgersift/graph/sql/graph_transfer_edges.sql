SELECT from_account_id AS src, to_account_id AS dst, txn_count,
       total_amount::DOUBLE AS total_amount, avg_amount::DOUBLE AS avg_amount,
       min_amount::DOUBLE AS min_amount, max_amount::DOUBLE AS max_amount, first_txn, last_txn, has_flagged_txn
FROM gold_transaction_pairs
WHERE to_account_id IN (SELECT account_id FROM graph_account_nodes)
