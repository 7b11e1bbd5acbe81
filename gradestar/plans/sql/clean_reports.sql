SELECT row_ord,
    row_number() OVER (ORDER BY row_ord) AS report_no,
    lower(trim(jurisdiction, $whitespace)) AS country,
    parsed.report_date
FROM rating_sheet JOIN parse_report_dates parsed USING (row_ord)
WHERE jurisdiction IS NOT NULL AND parsed.report_date IS NOT NULL
