WITH named AS (
    SELECT sheet_id, col_no, coalesce(nullif(cell, ''), 'Unnamed: ' || col_no) AS name
    FROM (
        SELECT sheet_id, unnest(cells) AS cell, generate_subscripts(cells, 1)::INT - 1 AS col_no
        FROM sheet_rows
        WHERE row_no = 5
    )
),
headers AS (
    SELECT sheet_id, col_no, replace(replace(lower(trim(
        name || coalesce('.' || nullif(row_number() OVER (PARTITION BY sheet_id, name ORDER BY col_no) - 1, 0), ''),
        $whitespace
    )), chr(10), ' '), '  ', ' ') AS header
    FROM named
)
SELECT sheet_id, col_no, header,
    CASE
        WHEN col_no = 0 THEN 'country'
        WHEN col_no = min(col_no) FILTER (col_no > 0 AND header LIKE '%report date%') OVER (PARTITION BY sheet_id)
            THEN 'report_date'
        WHEN header LIKE 'r.%' THEN 'TC'
        WHEN header LIKE 'io%' THEN 'EFF'
        ELSE 'other'
    END AS role,
    CASE WHEN role IN ('TC', 'EFF') THEN upper(header) END AS metric_code
FROM headers
