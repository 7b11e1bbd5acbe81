SELECT type,
    row_number() OVER (PARTITION BY type ORDER BY avg(score_numeric) DESC, count(*) DESC, country) AS place,
    country, avg(score_numeric) AS avg_score, count(*) AS metrics_rated
FROM current_ratings
GROUP BY type, country
QUALIFY place <= 10
