SELECT CASE WHEN json_type(document, '$.model') = 'VARCHAR' THEN document ->> '$.model' END AS model,
    count(*) AS replies,
    count(*) FILTER (contains(document ->> '$.choices[0].message.content', '```')) AS fenced,
    count(*) FILTER (contains(sql, '--') OR contains(sql, '/*')) AS commented,
    count(*) FILTER (sql NOT ILIKE 'select%' AND sql NOT ILIKE 'with%') AS not_query,
    count(*) FILTER (NOT contains(lower(sql), 'vw_ratings_dashboard')) AS off_view,
    count(*) FILTER ((document ->> '$.choices[0].finish_reason') = 'length') AS truncated
FROM interpret_replies JOIN parsed_replies USING (call_id)
WHERE status = 200
GROUP BY ALL
