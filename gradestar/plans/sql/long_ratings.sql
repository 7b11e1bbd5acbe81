SELECT row_ord, metric_code, type, country, report_date, score_numeric
FROM labelled_cells
WHERE score_numeric IS NOT NULL
