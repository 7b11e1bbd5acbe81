SELECT country, max(score_numeric) AS max_score,
    row_number() OVER (ORDER BY max(score_numeric) DESC, country) AS place
FROM dashboard_view
GROUP BY country
QUALIFY place <= 5
