SELECT request_day, coalesce(error_kind, 'ok') AS outcome, count(*) AS requests,
    count(*) / sum(count(*)) OVER (PARTITION BY request_day) AS share
FROM sql_answers
JOIN (SELECT DISTINCT request_id, received_at::DATE AS request_day FROM question_requests) USING (request_id)
GROUP BY request_day, error_kind
