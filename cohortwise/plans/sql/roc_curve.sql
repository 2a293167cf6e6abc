WITH corners AS (
    FROM score_points WINDOW downward AS (PARTITION BY experiment_id ORDER BY probability DESC)
    QUALIFY row_number() OVER downward = 1
         OR negatives IS DISTINCT FROM lead(negatives) OVER downward
         OR positives IS DISTINCT FROM lead(positives) OVER downward
)
SELECT experiment_id,
       row_number() OVER (PARTITION BY experiment_id ORDER BY probability DESC) AS point_no,
       probability AS threshold, false_positives::BIGINT AS false_positives,
       true_positives::BIGINT AS true_positives,
       false_positives / all_negatives AS false_positive_rate,
       true_positives / all_positives AS true_positive_rate
FROM corners
UNION ALL
SELECT experiment_id, 0, NULL, 0, 0, 0, 0 FROM score_areas
