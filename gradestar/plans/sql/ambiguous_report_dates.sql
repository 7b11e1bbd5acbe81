SELECT row_ord, country, clean.report_date,
    make_timestamp(year(clean.report_date), day(clean.report_date), month(clean.report_date), 0, 0, 0)
        AS day_first_date,
    abs(date_diff('day', clean.report_date, day_first_date))::INT AS days_apart
FROM clean_reports clean JOIN rating_sheet sheet USING (row_ord)
WHERE regexp_full_match(trim(sheet.report_date, $whitespace), '\d\d?[/.-]\d\d?[/.-]\d+')
    AND day(clean.report_date) <= 12
    AND day(clean.report_date) != month(clean.report_date)
