WITH dated AS (
    SELECT experiment_id, make_timestamp(epoch_us(scored_at))::DATE AS score_date, y_true,
           CASE WHEN y_true IN (0, 1) AND probability BETWEEN 0 AND 1 THEN probability END AS p
    FROM holdout_scores
),
binned AS (
    SELECT *, (p - y_true) ** 2 AS squared_error,
           CASE WHEN p IS NOT NULL THEN abs(avg(p - y_true) OVER (
               PARTITION BY experiment_id, score_date, least(floor(p * 10), 9))) END AS gap
    FROM dated
)
SELECT experiment_id, score_date, count(p) AS n, count(*) - count(p) AS rejected_rows,
       count(*) FILTER (y_true = 0 AND p < 0.5) AS true_negatives,
       count(*) FILTER (y_true = 0 AND p >= 0.5) AS false_positives,
       count(*) FILTER (y_true = 1 AND p < 0.5) AS false_negatives,
       count(*) FILTER (y_true = 1 AND p >= 0.5) AS true_positives,
       CASE WHEN avg(squared_error) < 1e-12 THEN 0 ELSE avg(squared_error) END AS brier_score,
       CASE WHEN avg(gap) < 1e-12 THEN 0 ELSE avg(gap) END AS expected_calibration_error
FROM binned GROUP BY experiment_id, score_date
