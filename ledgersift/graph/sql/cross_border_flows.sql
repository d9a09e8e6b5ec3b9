SELECT * FROM all_cross_border_flows ORDER BY total_amount DESC, from_account, to_account LIMIT 25
