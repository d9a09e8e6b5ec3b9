WITH paid AS (
    SELECT *, count(*) OVER (PARTITION BY merchant_id) AS accounts
    FROM (SELECT DISTINCT merchant_id, from_account_id FROM silver_transaction JOIN silver_merchant USING (merchant_id))
)
SELECT a.merchant_id AS merchant_a, b.merchant_id AS merchant_b, count(*) AS shared_accounts,
       a.accounts AS accounts_a, b.accounts AS accounts_b, count(*) / (a.accounts + b.accounts - count(*)) AS jaccard
FROM paid a JOIN paid b ON a.from_account_id = b.from_account_id AND a.merchant_id < b.merchant_id
GROUP BY a.merchant_id, b.merchant_id, a.accounts, b.accounts
HAVING count(*) >= 3
