WITH questions AS (
    SELECT DISTINCT question_id, coalesce(dataset_variant, 'full_clean_v1') AS dataset_variant,
           coalesce(target_value, 1) AS outcome, coalesce(conditions, []) AS conditions
    FROM probability_questions
),
entries AS (
    SELECT conditions, unnest(conditions) AS entry FROM (SELECT DISTINCT conditions FROM questions)
),
accepted AS (
    FROM questions SEMI JOIN clean_names USING (dataset_variant)
    ANTI JOIN (FROM entries ANTI JOIN variables ON variable = entry.feature AND kind != 'target')
        USING (conditions)
),
matching_rows AS (
    SELECT conditions, response_id
    FROM entries JOIN answers ON variable = entry.feature AND value = entry.answer
    GROUP BY ALL HAVING count(*) = len(conditions)
    UNION ALL
    SELECT [], response_id FROM valid
),
matches AS (
    SELECT conditions, dataset_variant, count(*) AS matched, sum(diabetes_binary) AS positives
    FROM matching_rows JOIN clean USING (response_id) GROUP BY ALL
),
samples AS (
    SELECT dataset_variant, count(response_id) AS sample_size, avg(diabetes_binary) AS share
    FROM clean_names LEFT JOIN clean USING (dataset_variant) GROUP BY ALL
),
counts AS (
    SELECT question_id, sample_size, coalesce(matched, 0) AS denominator,
           coalesce(CASE outcome WHEN 1 THEN positives WHEN 0 THEN matched - positives END,
                    0)::BIGINT AS numerator,
           CASE outcome WHEN 1 THEN share WHEN 0 THEN 1 - share ELSE 0 * share END AS p_target,
           1.959963984540054::DOUBLE AS z
    FROM accepted JOIN samples USING (dataset_variant)
    LEFT JOIN matches USING (conditions, dataset_variant)
)
SELECT question_id,
       CASE WHEN denominator IS NULL THEN 'rejected' WHEN denominator = 0 THEN 'no_rows'
            WHEN denominator < 100 THEN 'small_sample' ELSE 'ok' END AS status,
       sample_size, denominator, numerator, p_target,
       denominator / nullif(sample_size, 0) AS p_conditions,
       numerator / nullif(sample_size, 0) AS p_joint,
       numerator / nullif(denominator, 0) AS p_conditional,
       CASE WHEN denominator > 0 THEN CASE WHEN numerator = 0 THEN 0
           ELSE (numerator + z * z / 2 - z * sqrt(numerator * (denominator - numerator) / denominator + z * z / 4))
                / (denominator + z * z) END END AS ci_lower,
       CASE WHEN denominator > 0 THEN CASE WHEN numerator = denominator THEN 1
           ELSE (numerator + z * z / 2 + z * sqrt(numerator * (denominator - numerator) / denominator + z * z / 4))
                / (denominator + z * z) END END AS ci_upper
FROM questions LEFT JOIN counts USING (question_id)
