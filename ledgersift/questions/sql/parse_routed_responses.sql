WITH outer_part AS (
    SELECT DISTINCT request_id, http_status, try_cast(response AS JSON) -> '$.choices[0].message.content' AS content
    FROM question_log
), inner_part AS (
    SELECT request_id, try_cast(content ->> '$' AS JSON) AS answer,
           CASE WHEN coalesce(http_status, 400) >= 400 THEN 'http_error'
                WHEN coalesce(json_type(content), '') <> 'VARCHAR' THEN 'no_content'
                WHEN coalesce(json_type(answer), '') <> 'OBJECT' THEN 'bad_content' END AS error
    FROM outer_part
)
SELECT request_id,
       if(error IS NULL, coalesce(answer ->> 'target', ''), NULL) AS target,
       if(error IS NULL, coalesce(answer ->> 'query', ''), NULL) AS query,
       if(error IS NULL, coalesce(answer ->> 'explanation', ''), NULL) AS explanation,
       CASE WHEN lower(target) IN ('sql', 'cypher') THEN lower(target) WHEN error IS NULL THEN 'unknown' END AS route,
       error
FROM inner_part
