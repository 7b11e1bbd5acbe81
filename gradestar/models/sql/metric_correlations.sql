SELECT tc.metric_code AS tc_metric, eff.metric_code AS eff_metric, count(*) AS countries,
    CASE
        WHEN count(DISTINCT tc.score_numeric) = 1 OR count(DISTINCT eff.score_numeric) = 1 THEN NULL
        WHEN count(*) * sum(tc.score_numeric * eff.score_numeric) = sum(tc.score_numeric) * sum(eff.score_numeric)
            THEN 0
        ELSE corr(tc.score_numeric, eff.score_numeric)
    END AS correlation
FROM current_ratings tc JOIN current_ratings eff USING (country)
WHERE tc.type = 'TC' AND eff.type = 'EFF'
GROUP BY ALL
