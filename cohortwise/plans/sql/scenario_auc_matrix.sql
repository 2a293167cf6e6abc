WITH latest AS (
    FROM experiments JOIN score_areas USING (experiment_id)
    WHERE training_strategy = 'original'
      AND split_name IN ('unique_grouped', 'unique_random', 'full_grouped', 'full_random')
    QUALIFY row_number() OVER (PARTITION BY model_name, split_name
                               ORDER BY started_at DESC, experiment_id DESC) = 1
)
SELECT model_name,
       max(roc_auc) FILTER (split_name = 'unique_grouped') AS unique_grouped,
       max(roc_auc) FILTER (split_name = 'unique_random') AS unique_random,
       max(roc_auc) FILTER (split_name = 'full_grouped') AS full_grouped,
       max(roc_auc) FILTER (split_name = 'full_random') AS full_random
FROM latest GROUP BY model_name
