SELECT country, metric_code, type, score_numeric, report_date, row_ord
FROM long_ratings
QUALIFY row_number() OVER (PARTITION BY country, metric_code ORDER BY report_date DESC, row_ord DESC) = 1
