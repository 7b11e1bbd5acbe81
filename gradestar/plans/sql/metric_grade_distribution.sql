SELECT metric_code, type,
    count(*) FILTER (score_numeric = 1) AS at_1,
    count(*) FILTER (score_numeric = 2) AS at_2,
    count(*) FILTER (score_numeric = 3) AS at_3,
    count(*) FILTER (score_numeric = 4) AS at_4,
    count(*) AS countries,
    (at_3 + at_4) / countries AS passing_share
FROM current_ratings
GROUP BY metric_code, type
