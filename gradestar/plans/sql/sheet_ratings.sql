SELECT sheet_id, row_no, col_no, lower(trim(cells[1], $whitespace)) AS country, moment AS report_date,
    metric_code, role AS type,
    list_position(
        CASE role WHEN 'TC' THEN ['NC', 'PC', 'LC', 'C'] WHEN 'EFF' THEN ['LE', 'ME', 'SE', 'HE'] END,
        upper(trim(cells[col_no + 1], $whitespace))
    )::DOUBLE AS score_numeric
FROM sheet_rows
JOIN sheet_layout_validation USING (sheet_id)
JOIN sheet_header_roles USING (sheet_id)
JOIN valid_date_texts ON raw = cells[date_col_no + 1]
WHERE verdict = 'ok' AND row_no > 5 AND cells[1] IS NOT NULL AND score_numeric IS NOT NULL
