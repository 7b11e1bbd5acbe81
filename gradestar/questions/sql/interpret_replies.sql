WITH classified AS (
    SELECT call_id, request_id, document ->> '$.choices[0].message.content' AS content,
        CASE
            WHEN failure = 'timeout' THEN 'timeout'
            WHEN failure = 'connection' THEN 'unreachable'
            WHEN failure IS NOT NULL THEN 'other'
            WHEN http_status = 401 THEN 'bad_credentials'
            WHEN http_status = 429 THEN 'rate_limited'
            WHEN http_status BETWEEN 400 AND 599 THEN 'upstream_http'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'other'
            WHEN coalesce(json_type(document, '$.choices'), 'OBJECT') = 'OBJECT' THEN 'bad_response'
            WHEN json_type(document, '$.choices[0]') IS DISTINCT FROM 'OBJECT' THEN 'other'
            WHEN json_type(document, '$.choices[0].message') IS NULL THEN 'bad_response'
            WHEN json_type(document, '$.choices[0].message') != 'OBJECT' THEN 'other'
            WHEN json_type(document, '$.choices[0].message.content') IS NULL THEN 'bad_response'
            WHEN json_type(document, '$.choices[0].message.content') != 'VARCHAR' THEN 'other'
        END AS error_kind
    FROM parsed_replies
)
SELECT call_id, request_id,
    CASE WHEN error_kind IS NULL THEN trim(replace(replace(content, '```sql', ''), '```', ''), $whitespace) END AS sql,
    CASE coalesce(error_kind, 'ok')
        WHEN 'ok' THEN 200
        WHEN 'bad_credentials' THEN 401
        WHEN 'rate_limited' THEN 429
        WHEN 'unreachable' THEN 503
        WHEN 'timeout' THEN 504
        ELSE 500
    END AS status,
    error_kind
FROM classified
