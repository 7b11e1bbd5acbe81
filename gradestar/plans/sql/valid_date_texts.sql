-- Every text of the wide sheet's date column, or of any cell of the grids, that is a valid date.
WITH formats(priority, shape, fields) AS (
    VALUES
        (1, '(\d{4})-(\d\d?)-(\d\d?)(?:[ T](\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)(?:Z|[+-]\d\d:\d\d)?)?', 'ymdt'),
        (2, '(\d{4})-(\d\d?)', 'ymdt'),
        (3, '(\d{4})', 'ymdt'),
        (4, '(\d\d?)/(\d\d?)/(\d{4})', 'mdyt'),
        (5, '(\d\d?)/(\d\d?)/(\d{4})', 'dmyt'),
        (6, '(\d{4})/(\d\d?)/(\d\d?)', 'ymdt'),
        (7, '(\d\d?)-(\d\d?)-(\d{4})', 'mdyt'),
        (8, '(\d\d?)-(\d\d?)-(\d{4})', 'dmyt'),
        (9, '(\d\d?)\.(\d\d?)\.(\d{4})', 'mdyt'),
        (10, '(\d\d?)\.(\d\d?)\.(\d{4})', 'dmyt'),
        (11, '([A-Za-z]+) (\d{4})', 'mydt'),
        (12, '([A-Za-z]+) (\d\d?), (\d{4})', 'mdyt'),
        (13, '(\d\d?) ([A-Za-z]+) (\d{4})', 'dmyt'),
        (14, '(\d\d?)-([A-Za-z]+)-(\d{4})', 'dmyt'),
        (15, '(\d{4})(\d\d)(\d\d)', 'ymdt'),
        (16, '(\d\d?)-(\d{4})', 'mydt'),
        (17, '(\d\d?)/(\d{4})', 'mydt'),
        (18, '(\d\d?)/(\d\d?)/(\d\d)', 'mdyt')
),
texts AS (
    SELECT raw, trim(raw, $whitespace) AS stripped
    FROM (SELECT report_date AS raw FROM rating_sheet UNION SELECT unnest(cells) FROM sheet_rows)
    WHERE regexp_matches(raw, '\d\d')
),
fits AS (
    SELECT raw, priority,
        string_split(regexp_replace(stripped, '^' || shape || '()()()$', '\1|\2|\3|\4'), '|') AS parts,
        parts[strpos(fields, 'y')] AS y,
        parts[strpos(fields, 'm')] AS m,
        parts[strpos(fields, 'd')] AS d,
        parts[strpos(fields, 't')] AS t
    FROM texts JOIN formats ON regexp_full_match(stripped, shape)
),
readings AS (
    SELECT raw, priority, try_strptime(
        CASE WHEN length(y) = 4 THEN y WHEN y < '69' THEN '20' || y ELSE '19' || y END
            || ' ' || coalesce(nullif(m, ''), '1')
            || ' ' || coalesce(nullif(d, ''), '1')
            || ' ' || coalesce(nullif(t, ''), '00:00'),
        ['%Y %m %d %H:%M', '%Y %m %d %H:%M:%S', '%Y %m %d %H:%M:%S.%f', '%Y %b %d %H:%M', '%Y %B %d %H:%M']
    ) AS moment
    FROM fits
)
SELECT raw, moment
FROM readings
WHERE moment IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY raw ORDER BY priority) = 1
    AND moment::DATE BETWEEN '1677-09-22' AND '2262-04-11'
