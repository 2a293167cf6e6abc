WITH sizes AS (
    SELECT experiment_id, count(*) AS n, avg(y_true) AS test_prevalence FROM scores GROUP BY ALL
)
SELECT own.experiment_id, coalesce(own.threshold, 0.5) AS threshold,
       CASE WHEN n IS NULL THEN 'missing_output' WHEN grid.threshold IS NULL THEN 'off_grid'
            ELSE 'ok' END AS status,
       n, test_prevalence, true_negatives, false_positives, false_negatives, true_positives,
       "precision", recall
FROM experiments own LEFT JOIN sizes USING (experiment_id)
LEFT JOIN score_thresholds grid ON grid.experiment_id = own.experiment_id
    AND abs(grid.threshold - coalesce(own.threshold, 0.5)) <= 1e-9
