SELECT experiment_id, bin, bin / 10 AS bin_lower, (bin + 1) / 10 AS bin_upper, count(*) AS n,
       avg(probability) AS mean_predicted, avg(y_true) AS observed_frequency,
       n >= 50 AS well_filled
FROM (SELECT *, least(floor(probability * 10), 9)::INT AS bin FROM scores)
GROUP BY experiment_id, bin
