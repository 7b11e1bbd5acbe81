SELECT country, avg(score_numeric) AS score_moyen,
    row_number() OVER (ORDER BY avg(score_numeric) DESC, country) AS place
FROM dashboard_view
GROUP BY country
