WITH corners AS (
    SELECT experiment_id, probability AS threshold,
           true_positives / (true_positives + false_positives) AS "precision",
           true_positives / all_positives AS recall
    FROM score_points WINDOW upward AS (PARTITION BY experiment_id ORDER BY probability)
    QUALIFY true_positives IS DISTINCT FROM lag(true_positives) OVER upward
         OR true_positives IS DISTINCT FROM lead(true_positives) OVER upward
    UNION ALL
    SELECT experiment_id, NULL, 1, 0 FROM score_areas
)
SELECT experiment_id,
       row_number() OVER (PARTITION BY experiment_id ORDER BY threshold NULLS LAST) - 1 AS point_no,
       threshold, "precision", recall
FROM corners
