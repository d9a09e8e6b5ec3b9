SELECT merchant_id, name, category, risk_tier, total_txns, flagged_txns, flag_rate
FROM gold_merchant_risk
WHERE flag_rate > 15
