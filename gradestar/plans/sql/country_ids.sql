SELECT country, row_number() OVER (ORDER BY min(row_ord)) AS country_id
FROM clean_reports
GROUP BY country
