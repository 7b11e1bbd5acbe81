SELECT regexp_replace(lower(question), '[' || $whitespace || ']+', ' ', 'g') AS question_key, count(*) AS asked
FROM validate_questions
WHERE status = 200
GROUP BY question_key
QUALIFY asked * 200 >= sum(asked) OVER ()
