SELECT sheet_id,
    CASE
        WHEN count(header) = 0 THEN 'no_header'
        WHEN count(DISTINCT header) < count(header) THEN 'header_collision'
        WHEN NOT bool_or(role = 'report_date') THEN 'no_date_column'
        WHEN count(metric_code) = 0 THEN 'no_metric_column'
        ELSE 'ok'
    END AS verdict,
    min(col_no) FILTER (role = 'report_date') AS date_col_no,
    count(*) FILTER (role = 'TC') AS tc_columns,
    count(*) FILTER (role = 'EFF') AS eff_columns,
    data_rows
FROM (SELECT sheet_id, count(*) FILTER (row_no > 5 AND list_count(cells) > 0) AS data_rows FROM sheet_rows GROUP BY ALL)
LEFT JOIN sheet_header_roles USING (sheet_id)
GROUP BY sheet_id, data_rows
