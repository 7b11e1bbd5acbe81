SELECT request_id,
    CASE WHEN failure IS NULL THEN 200 END AS http_status,
    CASE WHEN failure IS NULL THEN question END AS body,
    failure
FROM (
    SELECT *,
        CASE WHEN length(question) > 500 THEN 'timeout' WHEN contains(question, chr(10)) THEN 'connection' END
            AS failure
    FROM validate_questions
    WHERE status = 200
)
