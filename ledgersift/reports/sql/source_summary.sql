SELECT count(*) FILTER (kind = 'customer') AS customers, count(*) FILTER (kind = 'merchant') AS merchants,
       count(*) FILTER (kind = 'account') AS accounts, count(*) FILTER (kind = 'transaction') AS transactions,
       count(*) FILTER (is_flagged) AS flagged
FROM (
    SELECT 'transaction' AS kind, is_flagged FROM fact_transaction
    UNION ALL SELECT 'customer', false FROM dim_customer
    UNION ALL SELECT 'merchant', false FROM dim_merchant
    UNION ALL SELECT 'account', false FROM dim_account
)
