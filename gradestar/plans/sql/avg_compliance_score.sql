SELECT 'TC' AS type, count(*) AS ratings, avg(score_numeric) AS avg_score
FROM dashboard_view
WHERE dashboard_view.type = 'TC'
