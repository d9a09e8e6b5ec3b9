SELECT txn_id, from_account_id, from_customer_id, merchant_id, merchant_country, amount, txn_timestamp
FROM silver_transaction
WHERE txn_type = 'payment' AND amount >= 500
  AND from_country = 'GBR' AND merchant_country IN ('NGA', 'RUS', 'BRA', 'VNM', 'UKR')
