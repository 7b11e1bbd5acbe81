SELECT 'dim_country' AS object_name, count(*) AS row_count, count(*) - count(continent) AS null_continents,
    NULL::DOUBLE AS score_sum, NULL::TIMESTAMP AS last_report_date
FROM country_dimension
UNION ALL
SELECT 'dim_metric', count(*), NULL, NULL, NULL
FROM metric_dimension
UNION ALL
SELECT 'fact_ratings', count(*), NULL, coalesce(sum(score_numeric), 0), max(report_date)
FROM ratings_fact
UNION ALL
SELECT 'vw_ratings_dashboard', count(*), count(*) - count(continent), coalesce(sum(score_numeric), 0),
    max(report_date)
FROM dashboard_view
