WITH cell AS (
    SELECT 'dim_customer' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customer) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_merchant', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_merchant) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_account', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_account) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_transaction', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_transaction)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), longest (column_name, size) AS (
    VALUES ('name', 200), ('email', 255), ('phone', 20), ('country', 3), ('currency', 3), ('category', 50),
           ('city', 100), ('risk_tier', 10), ('account_type', 20), ('status', 15), ('channel', 20), ('txn_type', 20),
           ('flag_reason', 100)
), allowed (column_name, codes) AS (
    VALUES ('risk_tier', ['low', 'medium', 'high']), ('account_type', ['current', 'savings', 'credit']),
           ('status', ['active', 'suspended', 'closed']), ('channel', ['online', 'mobile', 'atm', 'branch', 'pos']),
           ('txn_type', ['payment', 'transfer', 'withdrawal', 'deposit'])
)
SELECT table_name, column_name, rule_name, count(*) FILTER (broken) AS violations
FROM (
    SELECT table_name, column_name, 'not_null' AS rule_name, value IS NULL AS broken FROM cell
    WHERE column_name NOT IN ('phone', 'city', 'closed_at', 'to_account_id', 'flag_reason')
      AND NOT (table_name = 'fact_transaction' AND column_name = 'merchant_id')
    UNION ALL
    SELECT table_name, column_name, 'max_length', length(value) > size FROM cell JOIN longest USING (column_name)
    UNION ALL
    SELECT table_name, column_name, 'allowed_values', NOT list_contains(codes, value)
    FROM cell JOIN allowed USING (column_name)
    UNION ALL
    SELECT table_name, column_name, 'positive', value::DOUBLE <= 0 FROM cell WHERE column_name = 'amount'
)
GROUP BY ALL
