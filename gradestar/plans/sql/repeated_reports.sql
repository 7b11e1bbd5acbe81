WITH graded AS (
    SELECT row_ord, country, report_date, list((metric_code, score_numeric) ORDER BY metric_code) AS grades
    FROM long_ratings
    GROUP BY ALL
)
SELECT country, report_date, min(row_ord) AS first_row_ord, count(*) AS copies,
    (count(*) - 1) * len(grades) AS surplus_ratings
FROM graded
GROUP BY country, report_date, grades
HAVING count(*) > 1
