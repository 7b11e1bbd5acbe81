SELECT grouping(continent, report_year, type)::INT AS rolled_up, continent, report_year, type,
    count(*) AS ratings, count(DISTINCT country) AS countries, avg(score_numeric) AS avg_score
FROM (SELECT *, year(report_date)::INT AS report_year FROM dashboard_view)
GROUP BY CUBE (continent, report_year, type)
HAVING count(*) > 0
