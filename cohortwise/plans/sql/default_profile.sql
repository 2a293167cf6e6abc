WITH features AS (
    SELECT *, count(*) OVER (PARTITION BY dataset_variant, variable, value) AS frequency
    FROM clean_answers WHERE kind != 'target'
),
defaults AS (
    SELECT dataset_variant, variable,
           CASE kind WHEN 'numeric' THEN 'median' ELSE 'mode' END AS rule_name,
           CASE kind WHEN 'numeric' THEN median(value)
                ELSE first(value ORDER BY frequency DESC, value) END AS default_value
    FROM features GROUP BY dataset_variant, variable, kind
)
SELECT dataset_variant, variable AS feature, rule_name, default_value,
       count(*) FILTER (value = default_value) AS rows_at_default
FROM defaults JOIN features USING (dataset_variant, variable) GROUP BY ALL
