SELECT *, lag(score_numeric) OVER (PARTITION BY country, metric_code ORDER BY report_date) AS previous_score
FROM (
    SELECT country, metric_code, report_date, arg_max(score_numeric, row_ord) AS score_numeric
    FROM long_ratings
    GROUP BY ALL
)
