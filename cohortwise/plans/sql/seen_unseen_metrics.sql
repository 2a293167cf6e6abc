WITH seen AS (
    SELECT split_name, response_id, 'seen_in_training' AS subset
    FROM (SELECT DISTINCT split_name, vector FROM members WHERE side = 'train')
    JOIN responses USING (vector)
),
subsets AS (
    SELECT *, unnest(['all', coalesce(subset, 'unseen_in_training')]) AS test_subset
    FROM scores JOIN experiments USING (experiment_id)
    LEFT JOIN seen USING (split_name, response_id)
),
ranked AS (
    SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank FROM subsets
    WINDOW upward AS (PARTITION BY experiment_id, test_subset ORDER BY probability)
)
SELECT experiment_id, test_subset, model_name, split_name, count(*) AS n,
       avg(y_true) AS test_prevalence,
       coalesce(avg(y_true) FILTER (probability >= 0.5), 0) AS "precision",
       avg((probability >= 0.5)::INT) FILTER (y_true = 1) AS recall,
       (avg(mid_rank) FILTER (y_true = 1) - (sum(y_true) + 1) / 2) / sum(1 - y_true) AS roc_auc,
       avg((probability - y_true) ** 2) AS brier_score
FROM ranked GROUP BY ALL HAVING count(DISTINCT y_true) = 2
