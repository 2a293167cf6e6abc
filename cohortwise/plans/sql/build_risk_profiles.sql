WITH entries AS (
    SELECT request_id, unnest(inputs) AS entry, generate_subscripts(inputs, 1) AS entry_no
    FROM (SELECT DISTINCT request_id, inputs FROM profile_requests)
),
counted AS (
    SELECT request_id, entry.feature AS variable, entry.answer AS entered FROM entries
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY request_id, entry.feature)
),
accepted AS (
    SELECT request_id, unnest(range(1, 22)) AS position
    FROM counted LEFT JOIN variables USING (variable)
    GROUP BY request_id
    HAVING bool_and(coalesce(kind != 'target' AND CASE
               WHEN variable = 'bmi' THEN isfinite(entered) AND entered > 0
               ELSE entered BETWEEN lowest AND highest AND entered = floor(entered) END, false))
       AND count(*) FILTER (variable IN ('high_bp', 'high_chol', 'bmi', 'smoker', 'phys_activity',
                                         'gen_hlth', 'sex', 'age')) = 8
),
defaults AS (
    SELECT variable, CASE WHEN kind = 'numeric' THEN median(value)
                          ELSE first(value ORDER BY frequency DESC, value) END AS typical
    FROM (SELECT *, count(*) OVER (PARTITION BY variable, value) AS frequency
          FROM clean_answers WHERE dataset_variant = 'unique_profile_v1')
    GROUP BY variable, kind
)
SELECT request_id, variable AS feature, coalesce(entered, typical) AS answer,
       entered IS NULL AS defaulted, code_label
FROM accepted JOIN variables USING (position)
LEFT JOIN counted USING (request_id, variable)
LEFT JOIN defaults USING (variable)
LEFT JOIN code_labels ON variable_name = variable AND answer_code = coalesce(entered, typical)
