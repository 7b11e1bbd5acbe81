SELECT regexp_replace(regexp_replace(trim(raw_date, $whitespace), '[0-9]', '9', 'g'), '\pL+', 'a', 'g') AS shape,
    count(*) AS cells,
    count(*) - count(parsed.report_date) AS invalid_cells,
    min(raw_date) FILTER (parsed.report_date IS NULL) AS invalid_example
FROM (SELECT row_ord, report_date AS raw_date FROM rating_sheet) JOIN parse_report_dates parsed USING (row_ord)
WHERE raw_date IS NOT NULL
GROUP BY shape
