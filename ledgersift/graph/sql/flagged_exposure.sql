WITH RECURSIVE origin AS (
    SELECT DISTINCT unnest([src, dst]) AS id FROM graph_transfer_edges WHERE has_flagged_txn = 1
), reached (account_id, hops, nearest_origin) USING KEY (account_id) AS (
    SELECT id, 0, id FROM origin
    UNION ALL
    SELECT dst, min(hops) + 1, min(nearest_origin)
    FROM reached JOIN graph_transfer_edges ON src = account_id
    WHERE dst NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY dst
)
SELECT * FROM reached
