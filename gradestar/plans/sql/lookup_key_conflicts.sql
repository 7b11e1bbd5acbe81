WITH repeated AS (
    SELECT country, count(*) AS lookup_rows, count(DISTINCT [continent]) AS continents
    FROM normalized_lookup
    WHERE country IS NOT NULL
    GROUP BY country
    HAVING count(*) > 1
)
SELECT country, lookup_rows, continents, count(row_ord) AS ratings,
    ratings * (lookup_rows * continents - 1) AS surplus_view_rows
FROM repeated LEFT JOIN long_ratings USING (country)
GROUP BY country, lookup_rows, continents
