WITH names AS (
    SELECT country AS written, coalesce(suggestion, country) AS country, country_id, suggestion
    FROM country_ids LEFT JOIN unmatched_country_suggestions USING (country)
),
right_names AS (
    SELECT country,
        coalesce(min(country_id) FILTER (suggestion IS NULL), min(country_id)) AS country_id,
        count(suggestion) AS names_merged
    FROM names
    GROUP BY country
),
figures AS (
    SELECT names.country, count(*) AS view_rows, avg(score_numeric) AS avg_score
    FROM long_ratings
    JOIN names ON written = long_ratings.country
    LEFT JOIN normalized_lookup ON normalized_lookup.country = names.country
    GROUP BY names.country
)
SELECT DISTINCT country, continent, country_id, names_merged, coalesce(view_rows, 0) AS view_rows, avg_score
FROM right_names LEFT JOIN normalized_lookup USING (country) LEFT JOIN figures USING (country)
