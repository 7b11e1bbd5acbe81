WITH RECURSIVE names AS (
    SELECT country, spelling, count(*) AS reports
    FROM clean_reports JOIN single_byte_names USING (country)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a.country AS alias, b.country AS neighbour
    FROM names a JOIN names b
        ON abs(length(a.spelling) - length(b.spelling)) <= 1 AND levenshtein(a.spelling, b.spelling) = 1
),
reachable(country, alias) AS (
    SELECT country, country FROM names
    UNION
    SELECT country, neighbour FROM reachable JOIN links USING (alias)
)
SELECT names.country, names.reports, first(other.country ORDER BY other.reports DESC, other.country) AS canonical,
    count(*) AS group_size
FROM names JOIN reachable USING (country) JOIN names other ON other.country = alias
GROUP BY ALL
