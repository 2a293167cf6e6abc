WITH gaps AS (
    SELECT variable,
           abs(avg(target) FILTER (value = 1) - avg(target) FILTER (value = 0)) AS gap
    FROM clean_answers WHERE kind = 'binary' AND dataset_variant = 'full_clean_v1'
    GROUP BY variable HAVING gap IS NOT NULL
    ORDER BY round(gap, 13) DESC, variable LIMIT 3
),
profiles AS (FROM clean WHERE dataset_variant = 'unique_profile_v1')
SELECT count(*) AS row_count,
       count(*) - (SELECT count(*) FROM profiles) AS duplicate_rows,
       100 * avg(diabetes_binary) AS target_percent,
       (SELECT 100 * avg(diabetes_binary) FROM profiles) AS unique_target_percent,
       avg(bmi) FILTER (diabetes_binary = 0) AS bmi_mean_negative,
       avg(bmi) FILTER (diabetes_binary = 1) AS bmi_mean_positive,
       100 * avg(diabetes_binary) FILTER (gen_hlth = 1) AS best_health_percent,
       100 * avg(diabetes_binary) FILTER (gen_hlth = 5) AS worst_health_percent,
       (SELECT string_agg(variable, ',' ORDER BY round(gap, 13) DESC, variable) FROM gaps)
           AS top_indicators,
       (SELECT min(roc_auc) FROM score_areas) AS min_roc_auc,
       (SELECT max(roc_auc) FROM score_areas) AS max_roc_auc,
       (SELECT experiment_id FROM score_areas ORDER BY roc_auc DESC, experiment_id LIMIT 1)
           AS top_experiment_id
FROM valid
