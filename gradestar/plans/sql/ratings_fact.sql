SELECT country_id, metric_id, report_date, score_numeric
FROM long_ratings
LEFT JOIN normalized_lookup USING (country)
JOIN country_ids USING (country)
JOIN metric_dimension USING (metric_code)
