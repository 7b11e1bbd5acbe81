SELECT country, metric_code, score_numeric, report_date, row_ord, times_rated
FROM current_ratings
JOIN (SELECT country, metric_code, count(*) AS times_rated FROM long_ratings GROUP BY ALL) USING (country, metric_code)
