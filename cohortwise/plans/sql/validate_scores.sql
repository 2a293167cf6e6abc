WITH logged AS (
    SELECT *, coalesce(y_true IN (0, 1), false) AS sound_outcome,
           coalesce(probability BETWEEN 0 AND 1, false) AS sound_probability
    FROM holdout_scores
)
SELECT experiment_id, count(model_name) > 0 AS registered, count(scored_at) AS row_count,
       count(*) FILTER (NOT sound_outcome) AS bad_outcomes,
       count(*) FILTER (NOT sound_probability) AS bad_probabilities,
       count(*) FILTER (sound_probability AND y_true = 0) AS negatives,
       count(*) FILTER (sound_probability AND y_true = 1) AS positives,
       negatives > 0 AND positives > 0 AS has_both_classes,
       has_both_classes AND negatives + positives = row_count AS is_valid
FROM logged FULL JOIN experiments USING (experiment_id) GROUP BY experiment_id
