SELECT DISTINCT * FROM fact_transaction
