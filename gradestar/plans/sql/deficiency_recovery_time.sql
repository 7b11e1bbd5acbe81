WITH spell_lengths AS (
    SELECT metric_code, date_diff('day', valid_from::DATE, (min(valid_from) FILTER (score_numeric >= 3) OVER (
        PARTITION BY country, metric_code ORDER BY valid_from DESC
    ))::DATE) AS days
    FROM rating_history
    QUALIFY score_numeric <= 2 AND (previous_score IS NULL OR previous_score >= 3)
)
SELECT metric_code, count(*) AS spells, count(days) AS recovered, median(days) AS median_days
FROM spell_lengths
GROUP BY metric_code
