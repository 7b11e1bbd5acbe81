-- DuckDB counts edits in bytes, so each distinct character is replaced by one ASCII character.
-- That works for up to 127 distinct characters.
WITH names AS (
    SELECT country FROM clean_reports UNION SELECT country FROM normalized_lookup WHERE country IS NOT NULL
),
alphabet AS (
    SELECT string_agg(letter, '' ORDER BY code) AS letters, string_agg(chr(code::INT), '' ORDER BY code) AS codes
    FROM (
        SELECT letter, row_number() OVER () AS code
        FROM (SELECT DISTINCT unnest(regexp_extract_all(country, '(?s).')) AS letter FROM names)
    )
)
SELECT country, translate(country, (SELECT letters FROM alphabet), (SELECT codes FROM alphabet)) AS spelling
FROM names
