WITH years AS (
    SELECT unnest(generate_series(min(year(report_date)), max(year(report_date))))::INT AS report_year
    FROM long_ratings
),
standings AS (
    SELECT country, type, metric_code, report_year, arg_max(score_numeric, (report_date, row_ord)) AS score
    FROM long_ratings JOIN years ON year(report_date) <= report_year
    GROUP BY ALL
)
SELECT country, type, report_year, count(*) AS metrics_rated, avg(score) AS avg_score
FROM standings
GROUP BY ALL
