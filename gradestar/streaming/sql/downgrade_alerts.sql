WITH accepted AS (
    SELECT ratings.*, received_at
    FROM long_ratings ratings JOIN rating_sheet USING (row_ord)
    QUALIFY ratings.report_date = max(ratings.report_date) OVER (
        PARTITION BY country, metric_code ORDER BY received_at, row_ord
    )
)
SELECT row_ord, metric_code, country, report_date,
    lag(score_numeric) OVER (PARTITION BY country, metric_code ORDER BY received_at, row_ord) AS old_score,
    score_numeric AS new_score
FROM accepted
QUALIFY new_score < old_score
