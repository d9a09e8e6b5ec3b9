SELECT * FROM all_intermediaries ORDER BY in_degree + out_degree DESC, account_id LIMIT 20
