WITH ranked AS (
    SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank
    FROM scores JOIN responses USING (response_id) WHERE site_id IS NOT NULL
    WINDOW upward AS (PARTITION BY experiment_id, site_id ORDER BY probability)
)
SELECT experiment_id, site_id, count(*) AS n, count(*) FILTER (y_true = 1) AS positives,
       avg(probability) AS mean_predicted, avg((probability - y_true) ** 2) AS brier_score,
       coalesce(avg((probability >= 0.5)::INT) FILTER (y_true = 1), 0) AS recall,
       (avg(mid_rank) FILTER (y_true = 1) - (positives + 1) / 2) / nullif(n - positives, 0)
           AS roc_auc
FROM ranked GROUP BY experiment_id, site_id
