SELECT row_ord,
    CASE
        WHEN first_cell IS NULL THEN 'blank_row'
        WHEN jurisdiction IS NULL THEN 'missing_country'
        WHEN coalesce(trim(report_date, $whitespace), '') = '' THEN 'missing_date'
        ELSE 'invalid_date'
    END AS reason,
    jurisdiction, report_date AS raw_date
FROM (SELECT *, coalesce(*COLUMNS(* EXCLUDE (row_ord, received_at))) AS first_cell FROM rating_sheet)
WHERE row_ord NOT IN (SELECT row_ord FROM clean_reports)
