SELECT country, report_date, metric_code, count(*) AS ratings,
    min(score_numeric) AS min_score, max(score_numeric) AS max_score,
    max(row_ord) AS last_row_ord, arg_max(score_numeric, row_ord) AS last_score
FROM long_ratings
GROUP BY ALL
HAVING min_score < max_score
