WITH marked AS (
    SELECT *, count(DISTINCT side) OVER (PARTITION BY split_name, vector) = 2 AS on_both
    FROM members
)
SELECT split_name, count(*) FILTER (side = 'train') AS train_rows,
       count(*) FILTER (side = 'test') AS test_rows,
       count(DISTINCT vector) FILTER (on_both) AS overlapping_vectors,
       count(*) FILTER (side = 'test' AND on_both) AS seen_test_rows,
       seen_test_rows / nullif(test_rows, 0) AS seen_test_share,
       CASE WHEN overlapping_vectors > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (SELECT DISTINCT split_name FROM split_members) LEFT JOIN marked USING (split_name)
GROUP BY split_name
