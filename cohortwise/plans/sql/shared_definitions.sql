-- The views that the statements in this folder build on.
WITH variables(variable, kind, lowest, highest, position) AS (VALUES
    ('high_bp', 'binary', 0, 1, 1), ('high_chol', 'binary', 0, 1, 2),
    ('chol_check', 'binary', 0, 1, 3), ('bmi', 'numeric', NULL, NULL, 4),
    ('smoker', 'binary', 0, 1, 5), ('stroke', 'binary', 0, 1, 6),
    ('heart_disease_or_attack', 'binary', 0, 1, 7), ('phys_activity', 'binary', 0, 1, 8),
    ('fruits', 'binary', 0, 1, 9), ('veggies', 'binary', 0, 1, 10),
    ('hvy_alcohol_consump', 'binary', 0, 1, 11), ('any_healthcare', 'binary', 0, 1, 12),
    ('no_docbc_cost', 'binary', 0, 1, 13), ('gen_hlth', 'ordinal', 1, 5, 14),
    ('ment_hlth', 'numeric', 0, 30, 15), ('phys_hlth', 'numeric', 0, 30, 16),
    ('diff_walk', 'binary', 0, 1, 17), ('sex', 'binary', 0, 1, 18),
    ('age', 'ordinal', 1, 13, 19), ('education', 'ordinal', 1, 6, 20),
    ('income', 'ordinal', 1, 8, 21), ('diabetes_binary', 'target', 0, 1, 22)
),
loaded AS (
    SELECT * REPLACE (if(isnan(bmi), NULL, bmi) AS bmi,
                      if(isnan(ment_hlth), NULL, ment_hlth) AS ment_hlth,
                      if(isnan(phys_hlth), NULL, phys_hlth) AS phys_hlth)
    FROM survey_responses
),
responses AS (
    SELECT *, [high_bp, high_chol, chol_check, bmi, smoker, stroke, heart_disease_or_attack,
               phys_activity, fruits, veggies, hvy_alcohol_consump, any_healthcare, no_docbc_cost,
               gen_hlth, ment_hlth, phys_hlth, diff_walk, sex, age, education, income] AS vector
    FROM loaded
),
answer_columns AS (
    SELECT * EXCLUDE (site_id, survey_year, interviewed_at, received_at, vector) FROM responses
),
answers AS (
    SELECT response_id, diabetes_binary AS target, variable, kind, position,
           list_append(vector, diabetes_binary)[position] AS value,
           coalesce(CASE WHEN variable = 'bmi' THEN isfinite(value) AND value > 0
                         ELSE value BETWEEN lowest AND highest AND value = floor(value) END,
                    false) AS is_legal
    FROM (SELECT *, unnest(range(1, 23)) AS position FROM responses)
    JOIN variables USING (position)
),
valid AS (
    SELECT * FROM responses
    WHERE response_id NOT IN (SELECT response_id FROM answers WHERE NOT is_legal)
),
clean_names(dataset_variant) AS (VALUES ('full_clean_v1'), ('unique_profile_v1')),
variant_names AS (SELECT 'raw_v1' AS dataset_variant UNION ALL FROM clean_names),
clean AS (
    SELECT 'full_clean_v1' AS dataset_variant, * FROM valid
    UNION ALL
    SELECT 'unique_profile_v1', * FROM valid
    QUALIFY response_id = min(response_id) OVER (PARTITION BY vector, diabetes_binary)
),
variants AS (SELECT 'raw_v1' AS dataset_variant, * FROM responses UNION ALL FROM clean),
clean_answers AS (SELECT dataset_variant, answers.* FROM clean JOIN answers USING (response_id)),
scores AS (
    SELECT * FROM holdout_scores WHERE y_true IN (0, 1) AND probability BETWEEN 0 AND 1
),
score_points AS (
    SELECT experiment_id, probability,
           count(*) FILTER (y_true = 0) AS negatives, count(*) FILTER (y_true = 1) AS positives,
           sum(negatives) OVER downward AS false_positives,
           sum(positives) OVER downward AS true_positives,
           sum(negatives) OVER (PARTITION BY experiment_id) AS all_negatives,
           sum(positives) OVER (PARTITION BY experiment_id) AS all_positives
    FROM scores GROUP BY experiment_id, probability
    WINDOW downward AS (PARTITION BY experiment_id ORDER BY probability DESC)
    QUALIFY all_negatives > 0 AND all_positives > 0
),
score_areas AS (
    SELECT experiment_id,
           sum(positives * (all_negatives - false_positives + negatives / 2))
               / (max(all_negatives) * max(all_positives)) AS roc_auc,
           sum(positives / all_positives * true_positives / (true_positives + false_positives))
               AS pr_auc
    FROM score_points GROUP BY experiment_id
),
score_thresholds AS (
    SELECT experiment_id, hundredths::INT AS threshold_percent, hundredths / 100 AS threshold,
           count(*) FILTER (y_true = 0 AND probability < hundredths / 100) AS true_negatives,
           count(*) FILTER (y_true = 0 AND probability >= hundredths / 100) AS false_positives,
           count(*) FILTER (y_true = 1 AND probability < hundredths / 100) AS false_negatives,
           count(*) FILTER (y_true = 1 AND probability >= hundredths / 100) AS true_positives,
           coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS "precision",
           coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall,
           coalesce(true_negatives / nullif(true_negatives + false_positives, 0), 0) AS specificity,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
    FROM (SELECT *, unnest(range(10, 91, 5)) AS hundredths FROM scores)
    GROUP BY experiment_id, hundredths
),
members AS (
    SELECT DISTINCT split_name, side, response_id, vector, diabetes_binary
    FROM split_members JOIN responses USING (response_id)
    WHERE side IN ('train', 'test')
)
