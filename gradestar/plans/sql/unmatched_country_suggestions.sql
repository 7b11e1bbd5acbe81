WITH listed AS (
    SELECT * FROM single_byte_names SEMI JOIN normalized_lookup USING (country)
),
unmatched AS (
    SELECT country, spelling, count(*) AS reports
    FROM clean_reports JOIN single_byte_names USING (country) ANTI JOIN listed USING (country)
    GROUP BY ALL
)
SELECT unmatched.country, reports, listed.country AS suggestion,
    levenshtein(unmatched.spelling, listed.spelling)::INT AS distance
FROM unmatched LEFT JOIN listed
    ON abs(length(unmatched.spelling) - length(listed.spelling)) <= 2
    AND levenshtein(unmatched.spelling, listed.spelling) <= 2
QUALIFY row_number() OVER (PARTITION BY unmatched.country ORDER BY distance, suggestion) = 1
