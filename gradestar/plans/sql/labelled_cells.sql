WITH cells AS (
    UNPIVOT (SELECT row_ord, COLUMNS('^(r_|io)\d+$') FROM rating_sheet)
    ON COLUMNS(* EXCLUDE (row_ord)) INTO NAME sheet_column VALUE cell
),
meanings AS MATERIALIZED (
    SELECT sheet_column, cell,
        upper(replace(sheet_column, '_', '.')) AS metric_code,
        CASE WHEN sheet_column LIKE 'io%' THEN 'EFF' ELSE 'TC' END AS type,
        upper(trim(cell, $whitespace)) AS label,
        list_position(
            CASE type WHEN 'TC' THEN ['NC', 'PC', 'LC', 'C'] ELSE ['LE', 'ME', 'SE', 'HE'] END, label
        )::DOUBLE AS score_numeric
    FROM (SELECT DISTINCT sheet_column, cell FROM cells)
)
SELECT row_ord, country, report_date, metric_code, type, label, score_numeric
FROM cells JOIN meanings USING (sheet_column, cell) JOIN clean_reports USING (row_ord)
