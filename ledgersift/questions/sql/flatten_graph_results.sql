WITH reply AS (
    SELECT DISTINCT request_id, try_cast(response AS JSON) -> '$.results[*]' AS results
    FROM graph_replies WHERE http_status < 400
), result AS (
    SELECT request_id, unnest(range(len(results)))::INT AS result_index, unnest(results) AS body FROM reply
), line AS (
    SELECT request_id, result_index, unnest(range(json_array_length(body, 'data')::INT))::INT AS row_index,
           unnest(body -> '$.data[*]') AS entry, body ->> '$.columns[*]' AS names
    FROM result
), cell AS (
    SELECT *, unnest(range(len(names)))::INT AS column_index, unnest(names) AS column_name FROM line
)
SELECT request_id, result_index, row_index, column_index, column_name, (entry -> 'row') ->> column_index AS cell_value
FROM cell
