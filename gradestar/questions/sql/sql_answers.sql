WITH first_replies AS (
    SELECT * FROM interpret_replies QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY call_id) = 1
)
SELECT request_id, question, NULL::VARCHAR AS sql, status, error_kind
FROM validate_questions
WHERE status != 200
UNION ALL
SELECT request_id, question, sql, coalesce(reply.status, 504),
    CASE WHEN call_id IS NULL THEN 'timeout' ELSE reply.error_kind END
FROM validate_questions request LEFT JOIN first_replies reply USING (request_id)
WHERE request.status = 200
