SELECT customer_id, name, country, risk_score, total_txn_count, avg_amount::DOUBLE AS avg_amount,
       max_single_txn::DOUBLE AS max_single_txn, pct_flagged, unique_merchants_total, international_txn_count
FROM gold_customer_features
