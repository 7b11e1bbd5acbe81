WITH batches AS (
    SELECT row_ord,
        CASE WHEN year(received_at) < 2024 THEN 1 WHEN year(received_at) = 2024 THEN 2 ELSE 3 END AS batch_no
    FROM rating_sheet
),
countries AS (
    SELECT country, row_number() OVER (ORDER BY min([batch_no, row_ord])) AS country_id
    FROM clean_reports JOIN batches USING (row_ord)
    GROUP BY country
),
metrics AS (
    SELECT metric_code, row_number() OVER (ORDER BY min(batch_no), min(reloaded.metric_id)) AS metric_id
    FROM long_ratings JOIN batches USING (row_ord) JOIN metric_dimension reloaded USING (metric_code)
    GROUP BY metric_code
)
SELECT country_id, metric_id, report_date, country, metric_code, score_numeric, batch_no
FROM long_ratings JOIN batches USING (row_ord) JOIN countries USING (country) JOIN metrics USING (metric_code)
QUALIFY row_number() OVER (PARTITION BY country, metric_code, report_date ORDER BY batch_no DESC, row_ord DESC) = 1
