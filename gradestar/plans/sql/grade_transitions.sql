SELECT metric_code, previous_score::INT AS from_score, score_numeric::INT AS to_score, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY metric_code, previous_score) AS share
FROM rating_steps
WHERE previous_score IS NOT NULL
GROUP BY metric_code, previous_score, score_numeric
