WITH texts AS (
    SELECT regexp_replace(lower(question), '[' || $whitespace || ']+', ' ', 'g') AS question_key, sql,
        count(*) AS votes
    FROM sql_answers
    WHERE status = 200 AND sql != ''
    GROUP BY ALL
)
SELECT *, (sum(votes) OVER wording)::BIGINT AS answers, count(*) OVER wording AS variants
FROM texts
WINDOW wording AS (PARTITION BY question_key)
QUALIFY row_number() OVER (PARTITION BY question_key ORDER BY votes DESC, sql) = 1
