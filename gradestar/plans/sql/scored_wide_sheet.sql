SELECT row_ord, country, clean.report_date,
    coalesce(list_position(['LE', 'ME', 'SE', 'HE'], upper(trim(COLUMNS('^io\d+$'), $whitespace))), 0)::DOUBLE,
    coalesce(list_position(['NC', 'PC', 'LC', 'C'], upper(trim(COLUMNS('^r_\d+$'), $whitespace))), 0)::DOUBLE
FROM clean_reports clean JOIN rating_sheet USING (row_ord)
