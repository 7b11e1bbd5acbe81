SELECT continent, type,
    row_number() OVER (PARTITION BY continent, type ORDER BY avg(score_numeric), metric_code) AS place,
    metric_code, count(*) AS countries, avg(score_numeric) AS avg_score
FROM current_ratings JOIN country_dimension USING (country)
GROUP BY continent, type, metric_code
QUALIFY place <= 5
