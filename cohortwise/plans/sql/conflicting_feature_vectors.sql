SELECT min(response_id) AS first_response_id,
       count(*) FILTER (diabetes_binary = 0) AS negatives,
       count(*) FILTER (diabetes_binary = 1) AS positives,
       avg(diabetes_binary) AS positive_share
FROM valid GROUP BY vector HAVING negatives > 0 AND positives > 0
