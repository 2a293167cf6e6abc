SELECT site_id, strftime(make_timestamp(epoch_us(interviewed_at)), '%Y-%m') AS interview_month,
       count(*) AS n, count(*) FILTER (diabetes_binary = 1) AS positives,
       100 * avg(diabetes_binary) AS target_percent, avg(bmi) AS bmi_mean
FROM valid WHERE site_id IS NOT NULL AND interviewed_at IS NOT NULL GROUP BY ALL
