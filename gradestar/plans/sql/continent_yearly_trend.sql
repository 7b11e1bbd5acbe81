WITH years AS (
    SELECT continent, type, year(report_date)::INT AS report_year, count(*) AS ratings,
        avg(score_numeric) AS avg_score
    FROM dashboard_view
    GROUP BY ALL
)
SELECT years.*, years.avg_score - earlier.avg_score AS yearly_change
FROM years LEFT JOIN years earlier
    ON years.continent IS NOT DISTINCT FROM earlier.continent
    AND years.type = earlier.type
    AND years.report_year = earlier.report_year + 1
