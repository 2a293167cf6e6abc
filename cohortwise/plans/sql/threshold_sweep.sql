SELECT experiment_id, threshold_percent, threshold, true_negatives, false_positives,
       false_negatives, true_positives, "precision", recall, specificity, f1
FROM score_thresholds
