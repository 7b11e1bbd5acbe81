SELECT country_id, country, continent, report_date, metric_code, type, score_numeric
FROM ratings_fact
JOIN country_dimension USING (country_id)
JOIN metric_dimension USING (metric_id)
