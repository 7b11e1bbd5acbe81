WITH calls AS (
    SELECT unnest(['minute', 'day']) AS span, sent_at,
        CASE
            WHEN json_type(document, '$.usage.total_tokens') IN ('BIGINT', 'UBIGINT')
                THEN (document ->> '$.usage.total_tokens')::BIGINT
            ELSE 0
        END AS used
    FROM parsed_replies
)
SELECT span, date_trunc(span, sent_at)::TIMESTAMP AS span_start, count(*) AS calls, sum(used)::BIGINT AS tokens,
    count(*) > CASE span WHEN 'minute' THEN 30 ELSE 14400 END AS over_calls,
    span = 'minute' AND tokens > 6000 AS over_tokens
FROM calls
GROUP BY span, span_start
