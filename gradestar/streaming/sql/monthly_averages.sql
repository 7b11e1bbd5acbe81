SELECT continent, type, date_trunc('month', report_date)::DATE AS report_month, count(*) AS ratings,
    avg(score_numeric) AS avg_score
FROM dashboard_view
GROUP BY ALL
