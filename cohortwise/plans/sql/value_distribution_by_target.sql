SELECT variable AS variable_name, value AS observed_value,
       count(*) FILTER (target = 0) AS negatives, count(*) FILTER (target = 1) AS positives,
       100 * negatives / nullif(sum(negatives) OVER whole, 0) AS percent_of_negatives,
       100 * positives / nullif(sum(positives) OVER whole, 0) AS percent_of_positives
FROM clean_answers WHERE dataset_variant = 'full_clean_v1' AND kind = 'numeric'
GROUP BY variable, value WINDOW whole AS (PARTITION BY variable)
