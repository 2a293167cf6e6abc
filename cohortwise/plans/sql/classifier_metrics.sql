WITH errors AS (
    SELECT experiment_id, count(*) AS n, avg((probability - y_true) ** 2) AS brier_score
    FROM scores GROUP BY ALL
)
SELECT experiment_id, model_name, n, (true_negatives + true_positives) / n AS accuracy,
       "precision", recall, specificity, f1, roc_auc, pr_auc, brier_score,
       true_negatives, false_positives, false_negatives, true_positives
FROM score_areas JOIN errors USING (experiment_id) JOIN score_thresholds USING (experiment_id)
LEFT JOIN experiments USING (experiment_id)
WHERE threshold_percent = 50
