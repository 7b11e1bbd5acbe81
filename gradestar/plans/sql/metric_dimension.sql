SELECT metric_code, type,
    row_number() OVER (ORDER BY type = 'EFF', regexp_extract(metric_code, '\d+')::INT) AS metric_id
FROM long_ratings
GROUP BY metric_code, type
