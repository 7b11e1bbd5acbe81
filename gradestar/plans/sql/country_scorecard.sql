SELECT country, reports, last_report_date,
    avg(score_numeric) FILTER (type = 'TC') AS tc_avg,
    avg(score_numeric) FILTER (type = 'EFF') AS eff_avg,
    tc_avg - eff_avg AS gap,
    count(score_numeric) AS metrics_rated,
    count(*) FILTER (score_numeric <= 2) AS deficient
FROM (SELECT country, count(*) AS reports, max(report_date) AS last_report_date FROM clean_reports GROUP BY country)
LEFT JOIN current_ratings USING (country)
GROUP BY country, reports, last_report_date
