WITH asked AS (
    SELECT DISTINCT request_id, received_at
    FROM question_requests JOIN validate_questions USING (request_id)
    WHERE status = 200
),
calls AS (
    SELECT replies.*, finished_at FROM interpret_replies replies JOIN model_replies USING (call_id)
)
SELECT asked.request_id, call_id, coalesce(status, 504) AS status, sql,
    (epoch_us(finished_at) - epoch_us(received_at)) // 1000 AS wait_ms
FROM asked LEFT JOIN calls
    ON asked.request_id = calls.request_id AND finished_at BETWEEN received_at AND received_at + INTERVAL 30 SECOND
