WITH RECURSIVE hop AS (
    SELECT * FROM silver_transaction WHERE to_account_id IS NOT NULL
), chain AS (
    SELECT [txn_id] AS ids, [from_account_id] AS senders, [amount] AS amounts, to_account_id AS holder,
           txn_timestamp AS started_at, txn_timestamp AS ended_at
    FROM hop
    UNION ALL
    SELECT list_append(ids, txn_id), list_append(senders, from_account_id), list_append(amounts, amount),
           to_account_id, started_at, txn_timestamp
    FROM chain JOIN hop ON from_account_id = holder
    WHERE len(ids) < 5 AND NOT list_contains(senders, from_account_id)
      AND epoch_us(txn_timestamp) - epoch_us(ended_at) BETWEEN 1 AND 7200000000
)
SELECT array_to_string(ids, '>') AS txn_path, len(ids)::INT AS ring_length, senders[1] AS start_account,
       started_at, ended_at, amounts[1] AS start_amount
FROM chain
WHERE len(ids) >= 3 AND holder = senders[1] AND list_max(amounts) - list_min(amounts) <= 200
