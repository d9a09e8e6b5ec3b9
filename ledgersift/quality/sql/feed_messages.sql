WITH parsed AS (
    SELECT *, if(json_type(try_cast(payload AS JSON)) = 'OBJECT', try_cast(payload AS JSON), NULL) AS doc
    FROM (SELECT DISTINCT * FROM txn_feed)
), strings AS (
    SELECT *, map_from_entries([
        (key, doc ->> key) FOR key IN list_distinct(json_keys(doc)) IF json_type(doc, key) = 'VARCHAR'
    ]) AS text
    FROM parsed
), typed AS (
    SELECT message_id, enqueued_at, doc IS NULL AS malformed,
           text['txn_id'] AS txn_id, text['from_account_id'] AS from_account_id,
           text['to_account_id'] AS to_account_id, text['merchant_id'] AS merchant_id,
           CASE WHEN json_type(doc, 'amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  OR regexp_full_match(text['amount'], '[+-]?(\d+\.?\d*|\.\d+)')
                THEN try_cast(doc ->> 'amount' AS DECIMAL(15, 2)) END AS amount,
           if(NOT json_exists(doc, 'currency'), 'GBP', text['currency']) AS currency,
           CASE WHEN regexp_full_match(text['txn_timestamp'], '[0-9-]{10}T[0-9:.]{5,}(Z|[+-][0-9:]{2,5})')
                THEN try_cast(text['txn_timestamp'] AS TIMESTAMPTZ) END AS txn_timestamp,
           text['channel'] AS channel, text['txn_type'] AS txn_type,
           CASE WHEN NOT json_exists(doc, 'is_flagged') THEN false
                WHEN json_type(doc, 'is_flagged') = 'BOOLEAN' THEN (doc ->> 'is_flagged') = 'true' END AS is_flagged,
           text['flag_reason'] AS flag_reason
    FROM strings
)
SELECT message_id,
       CASE WHEN malformed THEN 'malformed'
            WHEN txn_id || from_account_id || amount || currency || txn_timestamp || channel || txn_type || is_flagged
                IS NULL THEN 'incomplete'
            ELSE 'ok' END AS status,
       * EXCLUDE (message_id, malformed)
FROM typed
