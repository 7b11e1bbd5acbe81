WITH parsed AS (
    SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN json(body)::VARCHAR ELSE '{}' END AS document
    FROM question_requests
),
members AS (
    SELECT request_id, document, arg_max(type, id) AS kind, trim(arg_max(value, id) ->> '$', $whitespace) AS asked
    FROM parsed LEFT JOIN json_each(document) ON key = 'question'
    GROUP BY ALL
)
SELECT request_id,
    CASE WHEN kind = 'VARCHAR' THEN nullif(asked, '') END AS question,
    CASE
        WHEN document IN ('null', 'false', '0', '""', '[]') THEN 400
        WHEN json_type(document) != 'OBJECT' OR kind != 'VARCHAR' THEN 500
        WHEN question IS NULL THEN 400
        ELSE 200
    END AS status,
    CASE status WHEN 400 THEN 'empty_question' WHEN 500 THEN 'other' END AS error_kind
FROM members
