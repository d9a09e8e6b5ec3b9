SELECT merchant_id, name, category, country, risk_tier, total_txns, flagged_txns, flag_rate, unique_customers,
       avg_txn_amount::DOUBLE AS avg_txn_amount, total_volume::DOUBLE AS total_volume
FROM gold_merchant_risk
