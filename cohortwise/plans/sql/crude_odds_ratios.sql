WITH banded AS (
    SELECT variable, value, target, unnest([age::VARCHAR, 'all']) AS age_band
    FROM valid JOIN answers USING (response_id) WHERE kind = 'binary'
    UNION ALL
    SELECT variable, NULL, NULL, 'all' FROM variables WHERE kind = 'binary'
),
counts AS (
    SELECT variable AS feature, age_band,
           count(*) FILTER (value = 1 AND target = 1) AS yes_positives,
           count(*) FILTER (value = 1 AND target = 0) AS yes_negatives,
           count(*) FILTER (value = 0 AND target = 1) AS no_positives,
           count(*) FILTER (value = 0 AND target = 0) AS no_negatives,
           CASE WHEN count(DISTINCT value) = 2 AND count(DISTINCT target) = 2
                THEN 0 IN (yes_positives, yes_negatives, no_positives, no_negatives) END
               AS corrected,
           yes_positives + corrected::INT / 2 AS a, yes_negatives + corrected::INT / 2 AS b,
           no_positives + corrected::INT / 2 AS c, no_negatives + corrected::INT / 2 AS d
    FROM banded GROUP BY variable, age_band
)
SELECT * EXCLUDE (corrected, a, b, c, d, factor), a * d / (b * c) AS odds_ratio,
       odds_ratio / factor AS ci_lower, odds_ratio * factor AS ci_upper, corrected
FROM (SELECT *, exp(1.959963984540054 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS factor FROM counts)
