WITH silver_transaction AS (SELECT * FROM incremental_silver_merge)
{gold_transaction_pairs}
