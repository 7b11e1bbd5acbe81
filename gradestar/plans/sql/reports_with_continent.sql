SELECT row_ord, lookup_row_ord, country, report_date, continent
FROM clean_reports LEFT JOIN normalized_lookup USING (country)
