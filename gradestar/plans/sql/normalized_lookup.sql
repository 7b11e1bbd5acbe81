SELECT row_ord AS lookup_row_ord, lower(trim(pays, $whitespace)) AS country, continent
FROM continent_lookup
