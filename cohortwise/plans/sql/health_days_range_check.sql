SELECT variable AS variable_name, count(*) FILTER (value IS NULL) AS missing_count,
       count(*) FILTER (value NOT BETWEEN 0 AND 30) AS out_of_range_count,
       count(*) FILTER (value BETWEEN 0 AND 30 AND value != floor(value)) AS fractional_count,
       count(*) FILTER (value = 0) AS at_minimum_count,
       count(*) FILTER (value = 30) AS at_maximum_count
FROM answers WHERE variable IN ('ment_hlth', 'phys_hlth') GROUP BY variable
