SELECT *,
    rank() OVER (PARTITION BY continent, type ORDER BY avg_score DESC) AS place,
    count(*) OVER (PARTITION BY continent, type) AS peers,
    avg(avg_score) OVER (PARTITION BY continent, type) AS continent_avg
FROM (
    SELECT continent, type, country, avg(score_numeric) AS avg_score
    FROM current_ratings JOIN country_dimension USING (country)
    GROUP BY ALL
)
