WITH binned AS (
    SELECT *, least(floor(probability * 10), 9) AS bin,
           abs(avg(probability - y_true) OVER (PARTITION BY experiment_id, bin)) AS gap,
           (probability - y_true) ** 2 AS squared_error
    FROM scores
)
SELECT experiment_id, count(*) AS n,
       CASE WHEN avg(squared_error) < 1e-12 THEN 0 ELSE avg(squared_error) END AS brier_score,
       count(DISTINCT bin)::INT AS filled_bins,
       CASE WHEN avg(gap) < 1e-12 THEN 0 ELSE avg(gap) END AS expected_calibration_error
FROM binned GROUP BY experiment_id
