SELECT row_ord, moment AS report_date
FROM rating_sheet LEFT JOIN valid_date_texts ON rating_sheet.report_date = raw
