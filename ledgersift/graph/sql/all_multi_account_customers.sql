SELECT customer_id, name AS customer_name, risk_score, pct_flagged,
       count(*) AS acct_count, list(account_id ORDER BY account_id) AS account_ids
FROM node_owners
GROUP BY ALL
HAVING count(*) >= 3
