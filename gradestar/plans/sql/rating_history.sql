SELECT country, metric_code, report_date AS valid_from,
    lead(report_date) OVER (PARTITION BY country, metric_code ORDER BY report_date) AS valid_to,
    score_numeric, previous_score
FROM rating_steps
WHERE score_numeric IS DISTINCT FROM previous_score
